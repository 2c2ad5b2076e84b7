"""Probabilities of texts from a probabilistic suffix tree over words.

A state of the tree is a context: the last one to three words before a position. It holds
the counts of the words that follow it. A context is retained only if its distribution
diverges enough from that of the next shorter retained context, measured by the
likelihood it gains on the training texts. A word is scored by the longest retained
context before it, smoothed with the shorter ones down to plain word frequencies.

All sequences of up to four words that occur `LEAST_COUNT` times are counted, whatever the
size of the corpus. A sequence can only be that frequent if the sequences inside it are, so
each length is counted among extensions of the one before.

The tree is kept as one number for each sequence in it: what each occurrence adds to the
log-probability of a text. The most frequent sequences, at most 1 / `TABLE_SHARE` for each
length, are looked up in a table that every task has. The others join their texts at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from cornerman.llm.stages import written
from cornerman.llm.words import SPACED, mixed, slices, word_codes

LONGEST = 3
# A sequence enters the tree from this count on.
LEAST_COUNT = 3
# Sequences that make up this share of the training tokens are looked up instead of joined.
TABLE_SHARE = 5e-7
# Taken off each count in a context, for words that never followed it.
DISCOUNT = 0.5
# Log-likelihood (nats) that a context must gain for each word it lists.
LEAST_GAIN = 2.0

# The end of a text is a token; it is also the context of the next text's first word.
END = np.uint64(0)
# A sequence's code is its code without the last word * FACTOR + its code without the first word + OFFSET.
FACTOR, OFFSET = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)

# Sequences are counted in groups by code, one for about so many bytes of text.
GROUP_BYTES = 1 << 22
# Filters have 16 to 32 bits for each code, up to 64 MB.
MOST_BITS = 1 << 29


def token_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, an END after each text, and where the tokens of each text begin."""
    words, bounds = word_codes(texts, SPACED)
    return np.insert(words, bounds[1:], END), (bounds + np.arange(len(bounds)))[:-1]


def _find(table: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Position of each code in the sorted table, -1 where it is missing."""
    if not len(table):
        return np.full(len(codes), -1)
    at = np.minimum(np.searchsorted(table, codes), len(table) - 1)
    return np.where(table[at] == codes, at, -1)


class CodeFilter:
    """Says of a code that it is surely not in a set, or may be. It only saves work: what may be in the set is counted or joined."""

    def __init__(self, codes: DataFrame):
        size = min(MOST_BITS, max(1 << 15, 1 << (16 * codes.count()).bit_length()))
        bit = F.col("code").bitwiseAND(size - 1) + 1
        parts = (codes.groupBy(F.bitmap_bucket_number(bit).alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toArrow())
        self.bits = np.zeros((size >> 15, 4096), np.uint8)
        for part, bits in zip(parts["part"].to_pylist(), parts["bits"]):
            self.bits[part - 1] = np.frombuffer(bits.as_buffer(), np.uint8)
        self.bits, self.last = self.bits.ravel(), np.uint64(size - 1)

    def __call__(self, codes: np.ndarray) -> np.ndarray:
        at = codes & self.last
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _longer(tokens: np.ndarray, codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sequences of `length` tokens that end at each token, from those one shorter: without the last token, whole, and whether one is there."""
    before = np.concatenate([[END], codes[:-1]])
    inside = np.ones(len(tokens), bool)
    if length > 2:
        # Nothing before the start of a text is context.
        inside[0] = False
        inside[1:] = tokens[:-1] != END
    return before, before * FACTOR + codes + OFFSET, inside


def _candidates(tokens: np.ndarray, filters: list[CodeFilter]) -> tuple[np.ndarray, np.ndarray]:
    """All sequences one token longer than the filters know whose parts may be frequent: without the last token, and whole."""
    before, codes = np.zeros(len(tokens), np.uint64), tokens
    there = np.ones(len(tokens), bool)
    for length, frequent in enumerate(filters, 2):
        there[there] = frequent(codes[there])
        start = length == 2 and frequent(np.full(1, END))[0]
        before, codes, inside = _longer(tokens, codes, length)
        there &= np.concatenate([[start], there[:-1]]) & inside
    return before[there], codes[there]


def _summed(codes: np.ndarray, before: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each code once, in order, with how often it occurs."""
    order = np.argsort(codes)
    codes = codes[order]
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])[:len(codes)])
    times = np.diff(np.append(first, len(codes))) if times is None else np.add.reduceat(times[order], first, dtype=np.int64) if len(first) else times
    return codes[first], before[order[first]], times


def _packed(keys: np.ndarray, *columns: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """Each key once, from sorted keys, and the bytes of its stretch of every column."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    ends = np.append(starts[1:], len(keys))
    return keys[starts], [pa.array([c[s:e].tobytes() for s, e in zip(starts, ends)], pa.binary()) for c in columns]


def _unpacked(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.drop_null().to_pylist()), kind)


def _grouped(batches: Iterator[pa.RecordBatch], filters: list[CodeFilter], bits: int) -> Iterator[pa.RecordBatch]:
    """Counts of a few texts at a time, as one row of packed arrays for each group of codes."""
    for batch in slices(batches, "text"):
        before, codes = _candidates(token_codes(batch.column("text"))[0], filters)
        codes, before, times = _summed(codes, before)
        groups = (codes >> np.uint64(64 - bits)).astype(np.int32)
        parts, packed = _packed(groups, codes, before, times.astype(np.int32))
        yield pa.record_batch([pa.array(parts), *packed], ["part", "codes", "before", "times"])


def _counts(texts: DataFrame, filters: list[CodeFilter], bits: int, least: int) -> DataFrame:
    """Sequences one longer than the filters know that occur `least` times in all texts.

    Per sequence its `code`, `times`, and the codes without its last token (`context`) and without its first (`suffix`).
    """
    shared = texts.sparkSession.sparkContext.broadcast(filters)

    def total(group: pa.Table) -> pa.Table:
        codes, before, times = _summed(*[_unpacked(group[name], kind) for name, kind in (("codes", np.uint64), ("before", np.uint64), ("times", np.int32))])
        codes, before, times = (a[times >= least] for a in (codes, before, times))
        columns = [codes, before, codes - OFFSET - before * FACTOR]
        return pa.table([*[pa.array(c.view(np.int64)) for c in columns], pa.array(times)], ["code", "context", "suffix", "times"])

    return (texts.mapInArrow(lambda batches: _grouped(batches, shared.value, bits), "part int, codes binary, before binary, times binary")
            .groupBy("part").applyInArrow(total, "code long, context long, suffix long, times long"))


def _weighed(entries: DataFrame, shorter: DataFrame) -> DataFrame:
    """The listed words of all contexts of one length with their probabilities; what they add to scores only where the context is retained.

    `shorter` has the `times` and the `chance` of all sequences one word shorter.
    """
    context = Window.partitionBy("context")
    share = (F.col("times") - DISCOUNT) / F.col("before")
    gain = (F.sum(F.col("times") * F.log(F.col("own") / F.col("plain"))).over(context)
            + (F.col("before") - F.sum("times").over(context)) * F.log("passed"))
    return (entries.join(shorter.select(F.col("code").alias("suffix"), F.col("chance").alias("plain")), "suffix")
            .join(shorter.select(F.col("code").alias("context"), F.col("times").alias("before")), "context")
            .withColumn("passed", 1 - F.sum(share).over(context))
            .withColumn("own", share + F.col("passed") * F.col("plain"))
            .withColumn("retained", gain >= LEAST_GAIN * F.count("*").over(context))
            .select("code", "times", F.when(F.col("retained"), F.col("own")).otherwise(F.col("plain")).alias("chance"),
                    *[F.when(F.col("retained"), value).alias(name) for name, value in (
                        ("context", F.col("context")), ("before", F.col("before")), ("passed", F.log10("passed")),
                        ("value", F.log10(F.col("own") / F.col("plain") / F.col("passed"))))]))


def _values(weighed: DataFrame) -> DataFrame:
    """What occurrences add to a text's score: a retained context passes weight on, a word that it lists takes its own probability instead."""
    kept = weighed.where("context is not null")
    return kept.select("code", "times", "value").unionByName(
        kept.groupBy(F.col("context").alias("code")).agg(F.first("before").alias("times"), F.first("passed").alias("value")))


def _sorted(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """Codes in order and their values, ending with 0 for what is missing, which position -1 stands for."""
    found = rows.select("code", value).toArrow()
    codes = found["code"].to_numpy().view(np.uint64)
    order = np.argsort(codes)
    return codes[order], np.append(found[value].to_numpy()[order], 0.0)


class FrequentSequences:
    """The table of the most frequent words and sequences, and a filter for all sequences of the tree."""

    def __init__(self, words: DataFrame, values: DataFrame, least: int, unseen: float):
        self.unseen = unseen
        self.words, self.plain = _sorted(words.where(F.col("times") >= least).withColumn("plain", F.log10(F.col("times") + 1)), "plain")
        self.codes, self.values = _sorted(values.where(F.col("times") >= least), "value")
        self.word_values = np.append(self.values[_find(self.codes, self.words)], 0.0)
        self.in_tree = CodeFilter(values)

    def scores(self, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Per token whether its word is in the table and its scores, by frequency alone and by the tree; then places and codes of what is to be joined.

        Words outside the table count as never seen here.
        """
        word = _find(self.words, tokens)
        plain = self.unseen + self.plain[word]
        score = plain + self.word_values[word]
        places = [np.flatnonzero(word < 0)]
        rare, codes = [tokens[places[0]]], tokens
        for length in range(2, LONGEST + 2):
            _, codes, inside = _longer(tokens, codes, length)
            if length > 3:
                inside[1:] &= there[:-1]
            there = inside
            at = np.flatnonzero(there & self.in_tree(codes))
            found = _find(self.codes, codes[at])
            score[at] += self.values[found]
            places.append(at[found < 0])
            rare.append(codes[places[-1]])
        places, rare = np.concatenate(places), np.concatenate(rare)
        order = np.argsort(places, kind="stable")
        return word >= 0, plain, score, places[order], rare[order]


def _text_groups(rows: np.ndarray, bits: int) -> np.ndarray:
    return (mixed(rows.view(np.uint64)) >> np.uint64(64 - bits)).astype(np.int32)


def _scored(batches: Iterator[pa.RecordBatch], table: FrequentSequences, bits: int) -> Iterator[pa.RecordBatch]:
    """A row for each text, scored as far as the table goes, and packed rows with the codes to be joined, one for each group of codes."""
    for batch in slices(batches, "text"):
        types = {"part": pa.int32(), "id": batch.column("id").type, "held_out": pa.bool_(), "n_tokens": pa.int64(), "n_known": pa.int64(),
                 "base_score": pa.float64(), "score": pa.float64(), "row": pa.int64(), "texts": pa.binary(), "packed": pa.binary()}

        def rows(**columns) -> pa.RecordBatch:
            missing = {name: pa.nulls(len(columns["part"]), kind) for name, kind in types.items() if name not in columns}
            return pa.RecordBatch.from_pydict({name: (columns | missing)[name] for name in types})

        tokens, begins = token_codes(batch.column("text"))
        known, plain, score, places, rare = table.scores(tokens)
        sizes = np.diff(np.append(begins, len(tokens)))
        yield rows(part=pa.array(_text_groups(batch.column("row").to_numpy(), bits)), id=batch.column("id"), held_out=batch.column("held_out"),
                   row=batch.column("row"), n_tokens=pa.array(sizes), n_known=pa.array(np.add.reduceat(known, begins, dtype=np.int64)),
                   base_score=pa.array(np.add.reduceat(plain, begins)), score=pa.array(np.add.reduceat(score, begins)))
        groups = (rare >> np.uint64(64 - bits)).astype(np.int32)
        order = np.argsort(groups, kind="stable")
        texts = batch.column("row").to_numpy()[np.searchsorted(begins, places, side="right") - 1]
        parts, (texts, codes) = _packed(groups[order], texts[order], rare[order])
        yield rows(part=pa.array(parts), texts=texts, packed=codes)


def _joined(scored: pa.Table, others: pa.Table, bits: int) -> pa.Table:
    """The texts' rows as they are, and packed rows with what the sequences of one group add to texts, one for each group of texts."""
    docs, asked = scored.filter(scored["row"].is_valid()), scored.filter(scored["row"].is_null())
    codes, texts = _unpacked(asked["packed"], np.uint64), _unpacked(asked["texts"], np.int64)
    # A word has its frequency and, as a context, a value in the tree.
    known, same = np.unique(others["code"].to_numpy().view(np.uint64), return_inverse=True)
    word, value = others["word"].to_numpy(), others["value"].to_numpy()
    at = _find(known, codes)
    rows, nth = np.unique(texts, return_inverse=True)
    sums = np.stack([np.bincount(nth, np.append(np.bincount(same, each, len(known)), 0.0)[at], len(rows))
                     for each in (word, word * value, value)], axis=1)
    groups = _text_groups(rows, bits)
    order = np.argsort(groups, kind="stable")
    parts, (texts, sums) = _packed(groups[order], rows[order], sums[order])
    columns = {"part": pa.array(parts), "texts": texts, "packed": sums}
    return pa.concat_tables([docs, pa.table([columns.get(f.name, pa.nulls(len(parts), f.type)) for f in docs.schema], schema=docs.schema)])


def _added(group: pa.Table) -> pa.Table:
    """The texts of one group with all that was found for them added to their scores."""
    docs = group.filter(group["row"].is_valid()).sort_by("row")
    at = np.searchsorted(docs["row"].to_numpy(), _unpacked(group["texts"], np.int64))
    sums = _unpacked(group["packed"], np.float64).reshape(-1, 3)
    columns = {name: docs[name] for name in ("id", "held_out", "n_tokens", "n_known", "base_score", "score")}
    for name, added in zip(("n_known", "base_score", "score"), sums.T):
        total = docs[name].to_numpy() + np.bincount(at, added, len(docs))
        columns[name] = pa.array(total.astype(np.int64) if name == "n_known" else total)
    return pa.table(columns)


def score_texts(docs: DataFrame, held_out: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its id, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score`.

    Tokens are lower-cased words between white space and one end per text; a null text is
    empty. The tree learns from all documents that are not held out (a null counts as not).
    `score` is the log10 probability of the text, `base_score` the one by word frequencies
    alone, each count raised by one. `n_known` counts tokens that occur in training texts.
    Repeated rows each get their result; without training texts every token has probability 1.
    """
    out = F.coalesce(held_out, F.lit(False))
    texts = docs.select(F.col(text).cast("string").alias("text"), out.alias("out")).where("not out").select("text")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    bits = max(1, (size // GROUP_BYTES).bit_length())
    words = written(_counts(texts, [], bits, 1).select("code", "times"), "word-counts")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    known = words.where(F.col("times") >= LEAST_COUNT).select("code", "times", ((F.col("times") + 1) / F.lit(total + distinct + 1)).alias("chance"))

    filters, values = [], None
    for _ in range(LONGEST):
        filters.append(CodeFilter(known))
        known = written(_weighed(written(_counts(texts, filters, bits, LEAST_COUNT), "sequence-counts"), known), "contexts")
        values = _values(known) if values is None else values.unionByName(_values(known))
    values = written(values.groupBy("code").agg(F.max("times").alias("times"), F.sum("value").alias("value")), "tree")

    least = max(LEAST_COUNT, int(np.ceil(TABLE_SHARE * total)))
    table = docs.sparkSession.sparkContext.broadcast(FrequentSequences(words, values, least, -np.log10(total + distinct + 1)))
    rows = docs.select(F.col(id).alias("id"), out.alias("held_out"), F.monotonically_increasing_id().alias("row"), F.col(text).cast("string").alias("text"))
    result = f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    packed = f"part int, {result}, row long, texts binary, packed binary"
    bits = max(1, bits - 2)
    others = (words.where(F.col("times") < least).select("code", F.lit(1).alias("word"), F.log10(F.col("times") + 1).alias("value"))
              .unionByName(values.where(F.col("times") < least).select("code", F.lit(0).alias("word"), "value"))
              .withColumn("part", F.shiftrightunsigned("code", 64 - bits).cast("int")))
    scored = None
    # Half of the texts at a time, so that what is shuffled takes half the disk.
    for half in range(2):
        asked = rows.where(F.col("row") % 2 == half).mapInArrow(lambda batches: _scored(batches, table.value, bits), packed)
        found = asked.groupBy("part").cogroup(others.groupBy("part")).applyInArrow(lambda texts, known: _joined(texts, known, bits), packed)
        part = written(found.groupBy("part").applyInArrow(_added, result), "text-scores")
        scored = part if scored is None else scored.unionByName(part)
    return scored.select(F.col("id").alias(id), "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
