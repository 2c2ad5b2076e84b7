"""Find passages of benchmark items in training documents with an FM-index per shard.

A shard is a few megabytes of text inside one task. Its words are indexed, every
window of every benchmark item is searched backwards, all at once, and the places
where windows occur merge into spans to remove. Documents never cross a shuffle.

Only words that some item uses can be part of an occurrence, and only runs of such
words that are as long as the shortest window. The index holds those runs.

Items are read in passes of bounded size, so a benchmark larger than a task's memory
costs more passes over the documents, not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, functions as F

from cornerman.llm.fm_index import FMIndex
from cornerman.llm.stages import written
from cornerman.llm.words import ALPHANUMERIC, slices, word_codes

WINDOW = 13
# Benchmark text searched in one pass; it is sent to every executor.
PASS_BYTES = 32 << 20
# Occurrences located at once.
LOCATE_ROWS = 1 << 20

_STATE = "id {id}, text string, n_words long, n_hit long, spans array<struct<first:long,last:long>>, items array<string>"


def windows(items: pa.Table, width: int) -> dict:
    """Distinct windows by length, as symbols 1, 2, ... of a shared vocabulary, and their items."""
    codes, bounds = word_codes(pa.concat_arrays(items.column("text").chunks or [pa.array([], pa.string())]), ALPHANUMERIC)
    vocabulary, symbols = np.unique(codes, return_inverse=True)
    owners: dict[tuple, set] = {}
    for item, start, end in zip(items.column("item").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
        row = (symbols[start:end] + 1).tolist()
        for at in range(max(1, len(row) - width + 1) if row else 0):
            owners.setdefault(tuple(row[at:at + width]), set()).add(item)
    by_length: dict[int, list[tuple]] = {}
    for window in owners:
        by_length.setdefault(len(window), []).append(window)
    return {"vocabulary": vocabulary,
            "windows": {n: (np.array(ws, np.int64), [sorted(i for i in owners[w] if i is not None) for w in ws])
                        for n, ws in by_length.items()}}


def _known_runs(symbols: np.ndarray, bounds: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Runs of known words of one text that could hold a window, each with a 0 behind it.

    Returns the symbols and, for each, its place among all words.
    """
    known = np.concatenate([symbols > 0, [False]])
    starts_text = np.zeros(len(known), bool)
    starts_text[bounds] = True
    before = np.concatenate([[False], known[:-1]])
    begins = np.flatnonzero(known & (~before | starts_text))
    ends = np.flatnonzero(before & (~known | starts_text))
    long = ends - begins >= shortest
    begins, ends = begins[long], ends[long]
    sizes = ends - begins + 1
    places = np.repeat(begins - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes) + np.arange(int(sizes.sum()))
    runs = np.concatenate([symbols, [0]])[places]
    runs[np.cumsum(sizes) - 1] = 0
    return runs, places


def _occurrences(texts: pa.Array, benchmark: dict) -> tuple[np.ndarray, Iterator]:
    """Word bounds of each text, and (length, first words, windows) of all occurrences."""
    codes, bounds = word_codes(texts, ALPHANUMERIC)
    vocabulary, by_length = benchmark["vocabulary"], benchmark["windows"]

    def found():
        if not by_length or not len(codes):
            return
        at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
        symbols = np.where(vocabulary[at] == codes, at + 1, 0)
        runs, places = _known_runs(symbols, bounds, min(by_length))
        if not len(runs):
            return
        index = FMIndex(runs, len(vocabulary))
        for length, (phrases, _) in by_length.items():
            low, high = index.search(phrases)
            ends = np.cumsum(high - low)
            for start in range(0, int(ends[-1]), LOCATE_ROWS):
                nth = np.arange(start, min(start + LOCATE_ROWS, int(ends[-1])))
                window = np.searchsorted(ends, nth, side="right")
                yield length, places[index.locate(high[window] - (ends[window] - nth))], window
    return bounds, found()


def _search(shared: Broadcast):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            bounds, occurrences = _occurrences(batch.column("text"), shared.value)
            n_words = np.diff(bounds)
            items = [set(x or ()) for x in batch.column("items").to_pylist()]
            edges = np.zeros(int(bounds[-1]) + 1, np.int64)
            for start, spans in zip(bounds.tolist(), batch.column("spans").to_pylist()):
                for span in spans or ():
                    edges[start + span["first"]] += 1
                    edges[start + span["last"] + 1] -= 1
            for length, first, window in occurrences:
                edges += np.bincount(first, minlength=len(edges)) - np.bincount(first + length, minlength=len(edges))
                row = np.searchsorted(bounds, first, side="right") - 1
                names = shared.value["windows"][length][1]
                total = len(names)
                for pair in np.unique(row * total + window).tolist():
                    items[pair // total].update(names[pair % total])
            covered = np.cumsum(edges) > 0
            hits = np.concatenate([[0], np.cumsum(covered)])[bounds]
            spans = []
            for start, end, hit in zip(bounds[:-1].tolist(), bounds[1:].tolist(), np.diff(hits).tolist()):
                change = np.flatnonzero(np.diff(np.concatenate([[0], covered[start:end], [0]]))) if hit else []
                spans.append([{"first": int(a), "last": int(b) - 1} for a, b in zip(change[::2], change[1::2])])
            state = {"id": batch.column("id"), "text": batch.column("text"), "n_words": pa.array(n_words, pa.int64()),
                     "n_hit": pa.array(np.diff(hits), pa.int64()), "spans": pa.array(spans, batch.schema.field("spans").type),
                     "items": pa.array([sorted(x) for x in items], batch.schema.field("items").type)}
            yield pa.record_batch(list(state.values()), list(state))
    return search


def contamination(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                  item_id: str = "item_id", item_text: str = "text", width: int = WINDOW) -> DataFrame:
    """Per document: id, `n_words`, `n_hit`, merged `spans` of hit words and the sorted `items` found.

    Words are runs of letters and digits with A-Z lower-cased; characters beyond ASCII
    count as letters. A window is `width` consecutive words of an item, or a whole item
    of fewer words; a word inside any occurrence of a window is hit. Spans give the
    first and last word, counted from 0. A null text has no words. Items that share an
    id are one item; an item without an id marks words but is not listed. Repeated
    documents each get their row.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).cast("string").alias("text"))
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = int(total // PASS_BYTES) + 1
    kind = docs.schema[id].dataType.simpleString()
    schema = _STATE.format(id=kind)
    state = docs.select(F.col(id).alias("id"), F.col(text).cast("string").alias("text"),
                        F.lit(None).cast("array<struct<first:long,last:long>>").alias("spans"),
                        F.lit(None).cast("array<string>").alias("items"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k).toArrow()
        if k:
            state = written(state, "decontamination").select("id", "text", "spans", "items")
        state = state.mapInArrow(_search(spark.sparkContext.broadcast(windows(part, width))), schema)
    return state.select(F.col("id").alias(id), "n_words", "n_hit", "spans", "items")


def is_contaminated() -> Column:
    """A document with hit words is contaminated when they are a twentieth of it or more."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
