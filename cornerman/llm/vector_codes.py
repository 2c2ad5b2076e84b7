"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a codebook.

Codebooks are fitted by repeated averaging over all vectors. Finding the nearest entry is
most of the work, and neighbouring vectors need the same few entries looked at. So the
space of each part is cut into a grid. For a cell, an entry is out if even its least
distance to the cell's box exceeds another entry's greatest one. What is left is remembered
under the cell's hash and compared exactly, for every vector that falls into the cell.

All numbers are whole, so results are the same however rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cornerman.llm.stages import written
from cornerman.llm.whole_vectors import blocks, is_finite, summed, whole_numbers

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
# The grid has about so many cells from the smallest to the largest number of a codebook.
CELLS_ACROSS = 8
# Remembered cells per part and task; beyond that, a task starts to remember anew.
MEMO_CELLS = 1 << 16


class Memo:
    """The entries worth comparing in each grid cell seen so far, for one part of the vectors."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        self.side = max(1, int(entries.max() - entries.min()) // CELLS_ACROSS)
        self.factors = np.random.default_rng(0).integers(1 << 62, size=entries.shape[1]) | 1
        self._forget()

    def _forget(self) -> None:
        self.codes = np.zeros(0, np.int64)
        self.cells = np.zeros((0, self.entries.shape[1]), np.int64)
        self.allowed = np.zeros((0, len(self.entries)), bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """Per cell, which entries may be nearest to some point of its box."""
        low = (cells * self.side)[:, None]
        high = low + self.side - 1
        least = (np.maximum(np.maximum(low - self.entries, self.entries - high), 0)**2).sum(2)
        greatest = (np.maximum(np.abs(self.entries - low), np.abs(self.entries - high))**2).sum(2)
        return least <= greatest.min(axis=1)[:, None]

    def candidates(self, points: np.ndarray) -> np.ndarray:
        cells = points // self.side
        codes = cells @ self.factors
        seen, first = np.unique(codes, return_index=True)
        if len(self.codes) + len(seen) > MEMO_CELLS:
            self._forget()
        new = first[~np.isin(seen, self.codes)]
        if len(new):
            merged = np.concatenate([self.codes, codes[new]])
            order = np.argsort(merged)
            self.codes = merged[order]
            self.cells = np.concatenate([self.cells, cells[new]])[order]
            self.allowed = np.concatenate([self.allowed, self.undominated(cells[new])])[order]
        at = np.searchsorted(self.codes, codes)
        # Should two cells share a hash, the second one compares all entries.
        return self.allowed[at] | (self.cells[at] != cells).any(axis=1)[:, None]

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per point, the nearest entry (the first of equally near ones) and its squared distance."""
        allowed = self.candidates(points)
        found, distance = np.zeros(len(points), np.int64), np.full(len(points), np.iinfo(np.int64).max)
        for k, entry in enumerate(self.entries):
            rows = np.flatnonzero(allowed[:, k])
            squares = ((points[rows] - entry)**2).sum(axis=1)
            closer = squares < distance[rows]
            found[rows[closer]], distance[rows[closer]] = k, squares[closer]
        return found, distance


def _assigned(vectors: np.ndarray, memos: list[Memo]) -> tuple[np.ndarray, np.ndarray]:
    """Entry and squared distance of every part of every vector."""
    found = [memo.nearest(part) for memo, part in zip(memos, np.split(vectors, len(memos), axis=1))]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def fit(rows: DataFrame, start: np.ndarray, parts: int = PARTS, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) after averaging the vectors nearest to each entry, `rounds` times.

    `rows` holds blocks of vectors; `start` has the vectors that the entries start as.
    """
    width = start.shape[1]
    books = np.stack(np.split(start, parts, axis=1))
    for _ in range(rounds):
        memos = [Memo(book) for book in books]

        def totals(vectors: np.ndarray) -> np.ndarray:
            found, _ = _assigned(vectors, memos)
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for part, points in enumerate(np.split(vectors, parts, axis=1)):
                np.add.at(total[part], found[:, part], np.column_stack([points, np.ones(len(points), np.int64)]))
            return total

        total = summed(rows, width, totals)
        if not len(total):
            break
        total = total.reshape(*books.shape[:2], -1)
        sums, counts = total[..., :-1], total[..., -1:]
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)
    return books


def _encoded(batches: Iterator[pa.RecordBatch], books: np.ndarray, width: int, scale: int) -> Iterator[pa.RecordBatch]:
    memos = [Memo(book) for book in books]
    for batch in batches:
        found, distance = _assigned(whole_numbers(batch.column("vector"), width, scale), memos)
        codes = ["".join(f"{entry:02x}" for entry in row) for row in found.tolist()]
        yield pa.record_batch([batch.column("id"), batch.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                              ["id", "label", "code", "error"])


def compress(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", parts: int = PARTS,
             entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> DataFrame:
    """Per vector: its id, `code` (two hex digits a part), `error`, `label_error` and `codebooks_sha256`.

    Vectors that are null or hold nulls or non-finite numbers are left out. Numbers are
    multiplied by `scale` and rounded down; vectors are filled up with zeros to a length that
    the parts divide. Codebooks start as the vectors of the `entries` smallest ids (of rows
    that share an id, the smallest vector; rows without an id come last), so a smaller table has fewer entries.
    `error` is the squared distance to what the code stands for, `label_error` its sum over
    all vectors of the label, nulls being one label. Repeated rows each get their result.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector")).where(is_finite("vector"))
    kind = {field.name: field.dataType.simpleString() for field in rows.schema}
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    width = -(-longest // parts) * parts

    first = [r.id for r in rows.select("id").distinct().orderBy(F.col("id").asc_nulls_last()).limit(entries).collect()]
    chosen = F.exists(F.array(*[F.lit(i).cast(kind["id"]) for i in first]), lambda i: i.eqNullSafe(F.col("id"))) if first else F.lit(False)
    start = (rows.where(chosen).groupBy("id").agg(F.min("vector").alias("vector")).orderBy(F.col("id").asc_nulls_last())
             .select("vector").toArrow().column(0).combine_chunks())
    start = whole_numbers(start, width, scale) if first else np.zeros((1, width), np.int64)

    books = fit(blocks(rows, "vector", width, scale), start, parts, rounds)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = written(rows.mapInArrow(lambda batches: _encoded(batches, books, width, scale),
                                    f"id {kind['id']}, label {kind['label']}, code string, error long"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
            .select(F.col("id").alias(id), "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
