"""Vectors as whole numbers, in blocks that repeated passes read cheaply.

Scaling and rounding down once makes sums exact: they do not depend on how rows are dealt
to tasks. A pass adds up one small matrix over all blocks; only its total leaves the cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from cornerman.llm.stages import written

# Scaled entries beyond this count as this: sums of their squares stay within 64 bits.
LARGEST = 1 << 24


def is_finite(vector: str) -> Column:
    """True for vectors without nulls and non-finite numbers; null or false for all others."""
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def whole_numbers(vectors: pa.Array, width: int, scale: int) -> np.ndarray:
    """Entries times `scale`, rounded down; short vectors are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return np.clip(np.floor(rows * scale), -LARGEST, LARGEST).astype(np.int64)


def blocks(vectors: DataFrame, vector: str, width: int, scale: int) -> DataFrame:
    """The vectors' whole numbers as written blocks of many rows."""
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array([whole_numbers(batch.column(0), width, scale).tobytes()], pa.binary())], ["data"])
    return written(vectors.select(vector).mapInArrow(packed, "data binary"), "vector-blocks")


def summed(rows: DataFrame, width: int, matrix: Callable[[np.ndarray], np.ndarray], kind: type = np.int64) -> np.ndarray:
    """The sum of `matrix(block)` over all blocks, flat; empty if there are none."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for data in batch.column("data"):
                total = total + matrix(np.frombuffer(data.as_buffer(), np.int64).reshape(-1, width)).ravel()
        if np.ndim(total):
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])
    found = (rows.mapInArrow(partial, f"place long, value {'long' if kind is np.int64 else 'double'}")
             .groupBy("place").agg(F.sum("value").alias("value")).toArrow())
    total = np.zeros(found.num_rows, kind)
    total[found.column("place").to_numpy()] = found.column("value").to_numpy()
    return total
