"""Whitening: vectors turned and scaled so that their leading components have unit variance and no correlation.

The leading directions are found without forming a covariance matrix. A block of trial
directions Q is multiplied by the covariance in passes over all centred vectors, X'(XQ)/n.
Chebyshev polynomials of the covariance damp the part of the spectrum below the block,
orthogonalisation keeps directions apart, and a small eigenproblem inside the block
(Rayleigh-Ritz) sorts them. Rounds end when what the last pass returns proves the
directions right, up to the rounding of double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cornerman.llm.whole_vectors import blocks, is_finite, summed, whole_numbers

SCALE = 1024
# Added to the whole numbers, which makes them positive for common embeddings.
OFFSET = 100_000
COMPONENTS = 8
# Directions that are carried along: they widen the gap that the polynomial has to open.
SPARE = 24
# A polynomial raises the largest eigenvalue's part at most so far above the damped ones, so none drowns in rounding.
RAISED = 1e8
DEGREE = 12
# Residual, as a share of the largest eigenvalue, from which on directions count as exact.
EXACT = 1e-14
# Directions with less of the total variance than this have none.
LEAST_VARIANCE = 1e-12


@dataclass
class Whitening:
    """What is needed to whiten a vector: the sums of all vectors, unit directions and their variances."""

    count: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float


def _degree(largest: float, bound: float) -> int:
    """The degree at which a Chebyshev polynomial damping [0, bound] raises `largest` by RAISED."""
    stretch = np.arccosh(max(2 * largest / bound - 1, 1 + 1e-9))
    return int(np.clip(np.log(2 * RAISED) / stretch, 2, DEGREE))


def fit(rows: DataFrame, width: int, components: int = COMPONENTS) -> Whitening | None:
    """Directions of the largest variance over blocks of vectors; None without vectors."""
    sums = summed(rows, width, lambda x: np.append((x + OFFSET).sum(axis=0), len(x)))
    if not len(sums):
        return None
    count, sums = int(sums[-1]), sums[:-1]
    mean = sums / count - OFFSET

    def product(block: np.ndarray) -> np.ndarray:
        """The covariance times `block`, by one pass over all vectors."""
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ block)
        return summed(rows, width, part, np.float64).reshape(block.shape) / count

    total = float(summed(rows, width, lambda x: ((x - mean)**2).sum(keepdims=True), np.float64)[0]) / count
    size = min(width, components + SPARE)
    q = np.linalg.qr(np.random.default_rng(0).standard_normal((width, size)))[0]
    before = np.inf
    while True:
        vq = product(q)
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        residual = np.linalg.norm(vq - q * values, axis=0)[:components].max()
        # Rounding sets a floor: once small, a residual that no longer falls has reached it.
        if residual <= EXACT * values[0] or (residual <= 1e3 * EXACT * values[0] and residual > before / 2):
            break
        before = residual
        bound = max(values[-1], LEAST_VARIANCE * total)
        last, now = q, 2 / bound * vq - q
        for _ in range(_degree(values[0], bound) - 1):
            last, now = now, 2 * (2 / bound * product(now) - now) - last
        # Columns of equal length, largest variance first: each keeps what the ones before it lack.
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    kept = np.flatnonzero(values[:components] > LEAST_VARIANCE * total)
    q, values = q[:, kept], values[kept]
    scaled = q / np.sqrt(values)
    error = np.abs(scaled.T @ product(scaled) - np.eye(len(kept))).max(initial=0) if len(kept) else 0.0
    return Whitening(count, sums, q, values, total, float(error))


def _deviations(x: np.ndarray, fitted: Whitening) -> pa.Array:
    """Per vector, the sum of (n * x - sum)^2: in 64 bits where that holds it, else by Python's integers."""
    apart = fitted.count * (x + OFFSET) - fitted.sums
    if (apart.astype(np.float64)**2).sum(axis=1).max(initial=0) < 2.0**62:
        return pa.array((apart**2).sum(axis=1)).cast(pa.decimal128(38, 0))
    return pa.array((apart.astype(object)**2).sum(axis=1).tolist(), pa.decimal128(38, 0))


def _whitened(batches: Iterator[pa.RecordBatch], fitted: Whitening) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = whole_numbers(batch.column("vector"), len(fitted.sums), SCALE)
        values = (x - (fitted.sums / fitted.count - OFFSET)) @ (fitted.directions / np.sqrt(fitted.variances))
        ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
        yield pa.record_batch([batch.column("id"), _deviations(x, fitted), pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))],
                              ["id", "deviation", "whitened"])


def whiten(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Per vector and component: its id, `component` from 1 on, `n`, `deviation`, `whitened`, `explained` and `identity_error`.

    Vectors that are null or hold nulls or non-finite numbers are left out; short ones are
    filled up with zeros. Entries are multiplied by 1024, rounded down and raised by 100,000.
    Components are ordered by falling variance; those without variance are left out, so equal vectors
    alone give no rows. `n` is the number of vectors, `deviation` the exact sum over dimensions
    of (n * entry - sum of entries)^2, `explained` the component's share of all variance, and
    `identity_error` how far the whitened vectors' covariance is from the identity.
    Repeated rows each get their result.
    """
    rows = vectors.select(F.col(id).alias("id"), F.col(vector).alias("vector")).where(is_finite("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    fitted = fit(blocks(rows, "vector", width, SCALE), width, components)
    if fitted is None:
        fitted = Whitening(1, np.zeros(width, np.int64), np.zeros((width, 0)), np.zeros(0), 1.0, 0.0)
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return (rows.mapInArrow(lambda batches: _whitened(batches, fitted), f"id {kind}, deviation decimal(38,0), whitened array<double>")
            .select(F.col("id").alias(id), "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select(id, (F.col("place") + 1).alias("component"), F.lit(fitted.count).cast("long").alias("n"), "deviation", "whitened",
                    F.get(explained, F.col("place")).alias("explained"), F.lit(fitted.identity_error).alias("identity_error")))
