"""The language of each text, from its letters and from what its page and host say.

Three kinds of evidence add up as log-probabilities: how well the text's letter triples
fit each language, how often pages with this declared language are in each language, and
which languages the host publishes in. Host priors are smoothed towards those of the
host's address suffix, and these towards those of all texts, so a host with one page
leans on its neighbours. The counts behind priors are grouped aggregations over all texts.

Labels of all labelled texts are counted to find the languages. The letter model is
fitted on a bounded number of texts of each, so a language may be as rare as it likes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cornerman.llm.stages import written
from cornerman.llm.words import slices

# At most about this many texts of a language are read for its letters.
SAMPLE_TEXTS = 500
BUCKETS = 1 << 15
# Neighbouring triples share letters, so each counts as a part of independent evidence.
WEIGHT = 0.1
# Texts that a prior from one level up counts as.
SMOOTHING = 5.0

# Letters in lower case; bytes beyond ASCII are parts of letters, all else is a blank.
_LETTERS = np.array([b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256)], np.uint32)


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all letter triples of a column, and per text where its triples begin."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    letters = _LETTERS[data]
    codes = np.zeros(len(letters), np.uint32)
    if len(letters) > 2:
        codes[:-2] = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
    # Triples of two blanks or more say nothing, nor do those that reach into the next text.
    blank = letters == 32
    keep = np.ones(len(codes), bool)
    keep[:-2] = (blank[:-2].astype(np.int8) + blank[1:-1] + blank[2:]) < 2
    for back in (1, 2):
        keep[np.maximum(offsets[1:] - offsets[0] - back, 0)[offsets[1:] > offsets[0]]] = False
    return (codes[keep] * np.uint32(2654435761)) >> np.uint32(17), np.concatenate([[0], np.cumsum(keep)])[offsets - offsets[0]]


def _count_triples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        names = batch.column("language").dictionary_encode()
        buckets, bounds = _triples(batch.column("text"))
        places = np.repeat(names.indices.to_numpy().astype(np.int64), np.diff(bounds)) * BUCKETS + buckets
        places, counts = np.unique(places, return_counts=True)
        yield pa.record_batch([names.dictionary.take(pa.array(places // BUCKETS)), pa.array(places % BUCKETS), pa.array(counts)],
                              ["language", "bucket", "n"])


def fit_letters(labelled: DataFrame, id: str, text: str, language: str) -> tuple[list[str], np.ndarray]:
    """Languages of all labelled texts, and log-probabilities of triples in a bounded sample of each."""
    labelled = (labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
                .select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("language")))
    texts = labelled.groupBy("language").agg(F.count("*").alias("texts"))
    sample = (labelled.join(F.broadcast(texts), "language")
              .where(F.pmod(F.xxhash64("id", "text"), F.floor(F.col("texts") / SAMPLE_TEXTS) + 1) == 0).select("language", "text"))
    found = (sample.mapInArrow(_count_triples, "language string, bucket long, n long")
             .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names = found.column("language").to_numpy()
    languages = sorted(set(names))
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[np.searchsorted(languages, names) if languages else [], found.column("bucket").to_numpy()] += found.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def _score(weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            buckets, bounds = _triples(batch.column("text"))
            sizes = np.diff(bounds)
            sums = np.zeros((len(sizes), len(weights)))
            filled = sizes > 0
            if filled.any():
                for k, row in enumerate(weights):
                    sums[filled, k] = np.add.reduceat(row[buckets], bounds[:-1][filled], dtype=np.float64)
            scores = pa.FixedSizeListArray.from_arrays(pa.array(sums.ravel()), len(weights)).cast(pa.list_(pa.float64()))
            rest = [batch.column(n) for n in batch.schema.names if n != "text"]
            yield pa.record_batch([*rest, pa.array(sizes, pa.int64()), scores],
                                  [*(n for n in batch.schema.names if n != "text"), "triples", "scores"])
    return score


def _shares(counts: Column, above: Column) -> Column:
    """Counts per language as shares, smoothed towards the shares one level up."""
    total = F.aggregate(counts, F.lit(0.0), lambda s, n: s + n)
    return F.zip_with(counts, above, lambda n, a: (n + SMOOTHING * a) / (total + SMOOTHING))


def identify(docs: DataFrame, labelled: DataFrame, id: str = "doc_id", text: str = "text", declared: str = "lang",
             host: str = "source", suffix: str | None = None, label: tuple[str, str, str] = ("doc_id", "text", "lang")) -> DataFrame:
    """Per text: id, `language`, its `confidence`, and `text_language`, what the letters alone say.

    `language` is null when the text is in none of the languages: it has no letter triple,
    or its triples fit chance better than any language. Missing declarations, hosts and
    suffixes are values like any other. Repeated rows each get their result.
    """
    languages, weights = fit_letters(labelled, *label)
    kind = docs.schema[id].dataType.simpleString()
    rows = docs.select(F.col(id).alias("id"), F.lower(F.col(declared).cast("string")).alias("declared"),
                       F.col(host).cast("string").alias("host"),
                       (F.col(suffix).cast("string") if suffix else F.lit(None).cast("string")).alias("suffix"),
                       F.col(text).cast("string").alias("text"))
    if not languages:
        return rows.select(F.col("id").alias(id), F.lit(None).cast("string").alias("language"), F.lit(0.0).alias("confidence"),
                           F.lit(None).cast("string").alias("text_language"))
    scored = written(rows.mapInArrow(_score(weights), f"id {kind}, declared string, host string, suffix string, triples long, scores array<double>")
                     .withColumn("best", F.when(F.array_max("scores") > F.col("triples") * float(-np.log(BUCKETS)),
                                                F.array_position("scores", F.array_max("scores")).cast("int"))), "language-scores")
    votes = F.array(*[F.count_if(F.col("best") == k + 1).cast("double") for k in range(len(languages))])
    even = F.array(*[F.lit(1.0 / len(languages))] * len(languages))
    every = scored.agg(votes.alias("votes")).select(_shares(F.col("votes"), even).alias("every"))
    suffixes = (scored.groupBy("suffix").agg(votes.alias("votes")).join(F.broadcast(every))
                .select(F.col("suffix").alias("of_suffix"), _shares(F.col("votes"), F.col("every")).alias("above")))
    hosts = scored.groupBy("host", "suffix").agg(votes.alias("votes"))
    hosts = (hosts.join(suffixes, F.col("suffix").eqNullSafe(F.col("of_suffix")))
             .select(F.col("host").alias("of_host"), F.col("suffix").alias("of_suffix"), _shares(F.col("votes"), F.col("above")).alias("prior")))
    # How likely each declaration is in a language, relative to how common it is.
    claims = (scored.groupBy("declared").agg(votes.alias("votes")).join(F.broadcast(every))
              .select(F.col("declared").alias("claim"), F.zip_with(_shares(F.col("votes"), F.col("every")), "every", lambda a, b: a / b).alias("claimed")))
    joined = (scored.join(hosts, F.col("host").eqNullSafe(F.col("of_host")) & F.col("suffix").eqNullSafe(F.col("of_suffix")))
              .join(claims, F.col("declared").eqNullSafe(F.col("claim"))))
    belief = F.zip_with(F.zip_with("prior", "claimed", lambda p, c: F.log(p) + F.log(c)), "scores", lambda a, s: a + WEIGHT * s)
    names = F.array(*[F.lit(n) for n in languages])
    top = F.array_max("belief")
    return (joined.withColumn("belief", belief)
            .select(F.col("id").alias(id),
                    F.when(F.col("best").isNotNull(), F.get(names, F.array_position("belief", top).cast("int") - 1)).alias("language"),
                    F.when(F.col("best").isNotNull(), 1 / F.aggregate(F.transform("belief", lambda b: F.exp(b - top)), F.lit(0.0), lambda s, x: s + x))
                    .otherwise(0.0).alias("confidence"),
                    F.get(names, F.col("best") - 1).alias("text_language")))


def page_parts(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add `text` without markup, `declared` language of the page, `host` and address `suffix`."""
    page = F.coalesce(F.col(html), F.lit(""))
    bare = F.regexp_replace(page, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", " ")
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]*)", 1))
    return pages.select("*", bare.alias("text"), host.alias("host"), F.regexp_extract(host, r"([^.]*)$", 1).alias("suffix"),
                        F.regexp_extract(page, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([A-Za-z]+)", 1).alias("declared"))
