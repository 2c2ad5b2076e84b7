"""Near-duplicate documents by exact Jaccard similarity of their word n-grams.

The document by n-gram incidence matrix is multiplied with its transpose in
blocks, and bounds that follow from set sizes discard documents and pairs before
their overlaps are counted:

1. Documents with equal sets are one row of the matrix, whatever their number.
2. The columns are cut into more parts than two sets can differ in, if they are to reach the
   bound: of n n-grams, 15 / 85 n for a similarity of 0.85. So some parts are equal in
   both, and so many that one of them is among the best few of each set, in any order that
   is the same for all sets. Parts without very frequent n-grams come first, then large
   ones: a passage that many documents quote, or a phrase they share by chance, brings
   hardly any together, however many documents there are.
3. A set that has none of its best parts in common with another links with nothing. Only
   the others are read again.
4. Rows that share such a part form blocks. Inside a block, overlaps are counted row
   by row against the rows not reached yet, so a family of near copies costs about as much
   as its n-grams, not its pairs. A family too large for one task is dealt out as
   pairs of tiles.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cornerman.llm.components import components
from cornerman.llm.stages import broadcast_few, written
from cornerman.llm.words import SPACED, mixed, slices, word_codes

WIDTH = 4
PERCENT = 85
# N-grams in one tile of a large block: 8 bytes each, two tiles a task.
TILE_GRAMS = 1 << 21
# Frequent n-grams are known from a table of counters: one for each value of their first 20 bits.
COUNTER_BITS = 20
# A counter is frequent in a task if it has so many times the mean there, and so many n-grams at least.
FREQUENT = 4

_FACTOR = np.uint64(0xD6E8FEB86659FD93)


def gram_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct n-grams of each text; a text of fewer words is one n-gram."""
    words, bounds = word_codes(texts, SPACED)
    grams = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        grams = grams * _FACTOR + words[k:k + len(grams)]
    grams = mixed(grams)
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if end - start >= width:
            yield np.unique(grams[start:end - width + 1])
        elif end > start:
            whole = np.full(1, end - start, np.uint64)
            for word in words[start:end]:
                whole = whole * _FACTOR + word
            yield mixed(whole)
        else:
            yield grams[:0]


def _lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)]).astype(np.int32)
    flat = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def _describe(batches: Iterator[pa.RecordBatch], width: int, percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        sizes, codes, parts = [], [], []
        for grams in gram_sets(batch.column("text"), width):
            sizes.append(len(grams))
            codes.append(int(np.add.reduce(mixed(grams ^ _FACTOR))) if len(grams) else 0)
            parts.append(meeting_keys(grams, frequency, percent))
        yield pa.record_batch([batch.column("id"), pa.array(sizes, pa.int64()),
                               pa.array(np.array(codes, np.uint64).view(np.int64)), _lists(parts)],
                              ["id", "n_shingles", "code", "keys"])


def _rows(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        grams = _lists(list(gram_sets(batch.column("text"), width)))
        yield pa.record_batch([batch.column("id"), grams.value_lengths(), grams], ["id", "size", "grams"])


def _counter(grams: np.ndarray) -> np.ndarray:
    return (grams.view(np.uint64) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _tally(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << COUNTER_BITS, np.int64)
    for batch in slices(batches, "text"):
        total += np.bincount(_counter(np.concatenate([np.zeros(0, np.uint64), *gram_sets(batch.column("text"), width)])), minlength=len(total))
    # The others would all come first anyway.
    used = np.flatnonzero(total > FREQUENT * max(1, total.mean()))
    yield pa.record_batch([pa.array(used), pa.array(total[used])], ["counter", "times"])


def _frequencies(texts: DataFrame, width: int) -> np.ndarray:
    """Per counter, 0 or how frequent its n-grams are, in powers of 4. The table has a fixed size, so every task gets it."""
    found = (texts.select("text").mapInArrow(partial(_tally, width=width), "counter long, times long")
             .groupBy("counter").agg(F.sum("times").alias("times")).toArrow())
    frequency = np.zeros(1 << COUNTER_BITS, np.int8)
    frequency[found.column("counter").to_numpy()] = np.log2(found.column("times").to_numpy()) // 2
    return frequency


def _differences(size: int, percent: int) -> int:
    """In how many n-grams a set of this size may differ from one that is similar enough."""
    return size * (100 - percent) // percent


def _level(size: int, percent: int) -> int:
    """Sets of this size are cut into 2 ** level parts, at least one more than they may differ in."""
    return (3 * _differences(size, percent) // 2).bit_length()


def meeting_keys(grams: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """Codes of parts of a set; two different sets whose similarity reaches `percent` share at least one."""
    size, differ = len(grams), _differences(len(grams), percent)
    if not differ:
        return grams[:0]
    often, codes = frequency[_counter(grams)], mixed(grams ^ _FACTOR)
    found = []
    # The larger set of a pair decides into how many parts both are cut.
    for level in range(_level(size, percent), _level(size * 100 // percent, percent) + 1):
        part = grams >> np.uint64(64 - level)
        begins = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        keys = np.add.reduceat(codes, begins)
        if len(begins) > differ:
            order = np.lexsort((keys, -np.diff(np.append(begins, size)), np.minimum.reduceat(often, begins)))
            found.append(keys[order[:differ + 1]])
        else:
            # Perhaps only empty parts are equal. Then both sets come here, and share one of their first n-grams.
            first = np.lexsort((grams, often))[:size * (100 - percent) // 100 + 1]
            found += [keys, grams[first]]
    return np.unique(np.concatenate(found))


def _row_keys(batches: Iterator[pa.RecordBatch], percent: int, frequency: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("grams")
        ends, grams = lists.offsets.to_numpy() - lists.offsets[0].as_py(), lists.flatten().to_numpy().view(np.uint64)
        found = [meeting_keys(grams[start:end], frequency, percent) for start, end in zip(ends[:-1], ends[1:])]
        yield pa.record_batch([pa.array(np.repeat(batch.column("id").to_numpy(), [len(f) for f in found])),
                               pa.array(np.concatenate([grams[:0], *found]).view(np.int64))], ["id", "key"])


def linked_rows(grams: np.ndarray, ends: np.ndarray, percent: int) -> np.ndarray:
    """For each row of a block, the first row that links reach from it.

    Row i has the n-grams grams[ends[i]:ends[i + 1]]. Each row reached is multiplied
    with the rows not reached yet, until none of those is left.
    """
    columns = np.unique(grams, return_inverse=True)[1]
    sizes = np.diff(ends)
    found = np.full(len(sizes), -1)
    marked = np.zeros(columns.max(initial=-1) + 1, np.int32)
    rest, rest_columns = np.arange(len(sizes)), columns
    waiting: list[int] = []
    while len(rest):
        if waiting:
            row = waiting.pop()
        else:
            row = int(rest[0])
            found[row] = row
            rest_columns = rest_columns[sizes[row]:]
            rest = rest[1:]
            if not len(rest):
                break
        own = columns[ends[row]:ends[row + 1]]
        marked[own] = 1
        begins = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        overlap = np.add.reduceat(marked[rest_columns], begins)
        marked[own] = 0
        linked = 100 * overlap >= percent * (sizes[rest] + sizes[row] - overlap)
        if linked.any():
            found[rest[linked]] = found[row]
            waiting.extend(rest[linked].tolist())
            rest_columns = rest_columns[np.repeat(~linked, sizes[rest])]
            rest = rest[~linked]
    return found


def _block_links(percent: int):
    def links(block: pa.Table) -> pa.Table:
        lists = pa.concat_arrays(block.column("grams").chunks)
        ends = lists.offsets.to_numpy()
        ids = block.column("id").to_numpy()
        reached = linked_rows(lists.flatten().to_numpy(), ends - ends[0], percent)
        return pa.table({"a": ids, "b": ids[reached]})
    return links


def _blocks(rows: DataFrame, met: DataFrame) -> DataFrame:
    """Rows of each family; a large family is dealt to tiles, and each pair of tiles is a block.

    Families and tiles are settled by ids and sizes, so that n-grams are shuffled only once, into their blocks.
    """
    families = met.select(F.col("node").alias("id"), F.col("component").alias("family"))
    families = families.unionByName(families.select(F.col("family").alias("id"), "family").distinct())
    tiles = (families.join(rows.select("id", "size"), "id").groupBy("family")
             .agg(F.ceil(F.sum("size") / TILE_GRAMS).cast("int").alias("tiles")))
    dealt = written(families.join(tiles, "family").withColumn("tile", F.pmod(F.xxhash64("id"), "tiles").cast("int")), "shingle-tiles")
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    return (rows.join(broadcast_few(dealt), "id").withColumn("other", other)
            .select("family", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
                    "id", "grams"))


def _alone(keys: DataFrame) -> DataFrame:
    """Per set in (code, key), how many of its keys no other set has."""
    return (keys.groupBy("key").agg(F.min("code").alias("code"), F.max("code").alias("last"))
            .where(F.col("code") == F.col("last")).groupBy("code").agg(F.count("*").alias("alone")))


def ngram_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", width: int = WIDTH,
                     percent: int = PERCENT) -> DataFrame:
    """Per document: its id, `n_shingles` and `component_id`, the smallest id that links reach.

    Documents link when their sets of `width`-word n-grams (lower-cased words between
    white space) have a Jaccard similarity of `percent` or more. A text of fewer words
    is one n-gram; a null or blank text has none and links with nothing. Copies link
    with each other. Ids are whole numbers; a row without one is left out.
    """
    narrow = docs.select(F.col(id).cast("long").alias("id"), F.col(text).cast("string").alias("text")).where("id is not null")
    shared = docs.sparkSession.sparkContext.broadcast(_frequencies(narrow, width))
    described = written(narrow.mapInArrow(lambda batches: _describe(batches, width, percent, shared.value),
                                          "id long, n_shingles long, code long, keys array<long>"), "shingle-sets")
    sets = described.where("n_shingles > 0").groupBy("code", "n_shingles").agg(F.min("id").alias("id"), F.max(F.size("keys")).alias("keys"))
    # Written, so their number decides how they are joined.
    left = written(sets.join(_alone(described.select("code", F.explode("keys").alias("key"))), "code", "left")
                   .where(F.coalesce("alone", F.lit(0)) < F.col("keys")).select("id"), "shingle-left")
    rows = written(narrow.join(broadcast_few(left), "id", "left_semi").dropDuplicates(["id"])
                   .mapInArrow(partial(_rows, width=width), "id long, size int, grams array<long>"), "shingle-rows")
    keys = written(rows.mapInArrow(lambda batches: _row_keys(batches, percent, shared.value), "id long, key long"), "shingle-keys")
    hubs = keys.groupBy("key").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    met = components(keys.join(hubs, "key").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    links = (_blocks(rows, met).groupBy("family", "low", "high")
             .applyInArrow(_block_links(percent), "a long, b long"))
    joined = components(links)
    classes = (sets.withColumnRenamed("id", "first_id").join(joined, F.col("first_id") == F.col("node"), "left")
               .select("code", "n_shingles", F.coalesce("component", "first_id").alias("component_id")))
    return (described.select("id", "n_shingles", "code").join(classes, ["code", "n_shingles"], "left")
            .select(F.col("id").alias(id), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
