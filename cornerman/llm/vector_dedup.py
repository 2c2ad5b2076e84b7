"""Near-duplicate vectors by product quantisation, with exact cosines at the end.

Coarse centroids cut the space into inverted lists; what is left of a vector after its
centroid is coded part by part. A query looks up its distance to every code of a list in
small tables, and only vectors that may be close enough are compared exactly.

No close pair is lost. A query probes each list whose border lies within the linking
distance, and a vector is skipped only if the table distance exceeds the linking distance
by more than the vector's own coding error. Centroids and codes are fitted on a bounded
sample, which decides the speed, not the result.

Copies of a vector are one entry. The members of a list and the vectors that probe it are
both dealt to parts of bounded size, and each pair of parts is compared on its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from cornerman.llm.components import components
from cornerman.llm.stages import written

COSINE = 0.98
SAMPLE_VECTORS = 8000
LISTS = 32
SUBSPACES = 8
CODES = 64
# About so many members of a list are compared with so many of its queries in one task, and queries compared at once.
PART_VECTORS = 2048
PART_QUERIES = 8192
QUERY_ROWS = 256


def _means(points: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Centroids by repeated averaging, starting from points spread over the sample."""
    centres = points[np.linspace(0, len(points) - 1, min(count, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centres)
        for k in np.unique(nearest):
            centres[k] = points[nearest == k].mean(axis=0)
    return centres


def _squares(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1), 0)


def _nearest(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return _squares(points, centres).argmin(axis=1)


def _units(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of unit length, padded with zeros to `width`; lengths are exact in double precision."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


class Quantiser:
    """Coarse centroids and, per part of the residual, a table of codes."""

    def __init__(self, sample: np.ndarray):
        self.width = sample.shape[1]
        self.centres = _means(sample, LISTS)
        rest = sample - self.centres[_nearest(sample, self.centres)]
        self.parts = np.array_split(np.arange(self.width), min(SUBSPACES, self.width))
        self.codes = [_means(rest[:, part], CODES) for part in self.parts]

    def encode(self, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its codes stand for."""
        codes = np.stack([_nearest(rest[:, part], table) for part, table in zip(self.parts, self.codes)], axis=1)
        errors = sum(((rest[:, part] - table[codes[:, k]])**2).sum(1) for k, (part, table) in enumerate(zip(self.parts, self.codes)))
        return codes, np.sqrt(errors)

    def distances(self, rest: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """From each query residual to each coded vector, by table lookups."""
        return np.sqrt(sum(_squares(rest[:, part], table)[:, codes[:, k]] for k, (part, table) in enumerate(zip(self.parts, self.codes))))

    def probes(self, units: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
        """Own list of each vector, and which lists hold a point within `reach` of it."""
        squares = _squares(units, self.centres)
        own = squares.argmin(axis=1)
        apart = np.sqrt(_squares(self.centres, self.centres))
        borders = squares - squares[np.arange(len(units)), own][:, None]
        return own, borders <= 2 * reach * apart[own] + 1e-9


def _merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the groups that links a-b connect; every row's label is a row of its group."""
    pairs = np.unique(np.stack([labels[a], labels[b]], axis=1), axis=0)
    target = np.arange(len(labels))
    while True:
        low = np.minimum(target[pairs[:, 0]], target[pairs[:, 1]])
        before = target.copy()
        np.minimum.at(target, pairs[:, 0], low)
        np.minimum.at(target, pairs[:, 1], low)
        target = target[target]
        if (target == before).all():
            return target[labels]


def _probe(quantiser: Quantiser, reach: float):
    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            own, near = quantiser.probes(_units(batch.column("vector"), quantiser.width), reach)
            row, listed = np.nonzero(near)
            taken = batch.take(pa.array(row))
            yield pa.record_batch([*taken.columns, pa.array(listed, pa.int32()), pa.array(listed == own[row])],
                                  [*batch.schema.names, "list", "member"])
    return probe


def _compare(quantiser: Quantiser, cosine: float, reach: float):
    def compare(block: pa.Table) -> pa.Table:
        units = _units(pa.concat_arrays(block.column("vector").chunks), quantiser.width)
        ids, copies = block.column("id").to_numpy(), block.column("copies").to_numpy()
        members, queries = (np.flatnonzero(block.column(role).to_numpy()) for role in ("member", "query"))
        rest = units - quantiser.centres[block.column("list")[0].as_py()]
        codes, errors = quantiser.encode(rest[members])
        links, labels = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for start in range(0, len(queries), QUERY_ROWS):
            rows = queries[start:start + QUERY_ROWS]
            maybe = quantiser.distances(rest[rows], codes) <= reach + errors + 1e-6
            query, member = np.nonzero(maybe)
            query, member = rows[query], members[member]
            close = np.zeros(len(query), bool)
            for at in range(0, len(query), 1 << 16):
                part = slice(at, at + (1 << 16))
                close[part] = np.einsum("ij,ij->i", units[query[part]], units[member[part]]) >= cosine
            close &= query != member
            query, member = query[close], member[close]
            if len(query):
                links += np.bincount(query, copies[member], minlength=len(ids)).astype(np.int64)
                labels = _merge(labels, query, member)
        linked = (links > 0) | (labels != np.arange(len(ids)))
        return pa.table({"a": ids[linked], "b": ids[labels][linked], "links": links[linked]})
    return compare


def _blocks(probed: DataFrame) -> DataFrame:
    """Deal each list to blocks, one for each part of its members and each part of its queries.

    Every vector that probes a list is a query there. It goes to all blocks of its part
    of the queries; a member also goes to all blocks of its part of the members.
    """
    place = ["label", "width", "list"]
    probed = probed.withColumn("width", F.size("vector"))
    sizes = (probed.groupBy(*place).agg(F.ceil(F.count_if("member") / PART_VECTORS).cast("int").alias("parts"),
                                        F.ceil(F.count("*") / PART_QUERIES).cast("int").alias("query_parts")).where("parts > 0"))
    dealt = (probed.join(sizes, place).withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
             .withColumn("asks", F.pmod(F.xxhash64("id", F.lit("query")), "query_parts").cast("int")))
    as_query = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.col("asks").alias("query_part")))
    as_member = F.transform(F.filter(F.sequence(F.lit(0), F.col("query_parts") - 1), lambda q: F.col("member") & (q != F.col("asks"))),
                            lambda q: F.struct(F.col("own").alias("part"), q.alias("query_part")))
    return (dealt.withColumn("block", F.explode(F.concat(as_query, as_member)))
            .select(*place, "block.part", "block.query_part", "id", "vector", "copies",
                    (F.col("member") & (F.col("own") == F.col("block.part"))).alias("member"),
                    (F.col("asks") == F.col("block.query_part")).alias("query")))


def near_vectors(vectors: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label", cosine: float = COSINE) -> DataFrame:
    """Per vector: its id, `n_links`, `component_id` and `kept`.

    Vectors link when their labels are equal and not null and their cosine is at least
    `cosine`. A vector that is null, empty or zero or holds nulls or non-finite numbers
    links with nothing, and vectors of different lengths do not link. The component is the smallest
    id that links reach; `kept` marks the vector that stands for it. Ids are whole numbers.
    """
    reach = float(np.sqrt(2 - 2 * cosine))
    rows = vectors.select(F.col(id).cast("long").alias("id"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists("vector", lambda x: x != 0))
    distinct = written(rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "vectors")
    total, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not total:
        return rows.select(F.col("id").alias(id), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    sample = distinct.where(F.pmod(F.xxhash64("id"), F.lit(total // SAMPLE_VECTORS + 1)) == 0).select("vector").toArrow()
    if not len(sample):
        sample = distinct.limit(1).select("vector").toArrow()
    quantiser = Quantiser(_units(pa.concat_arrays(sample.column("vector").chunks), width))

    schema = f"label {distinct.schema['label'].dataType.simpleString()}, vector array<double>, id long, copies long, list int, member boolean"
    probed = written(distinct.mapInArrow(_probe(quantiser, reach), schema), "vector-probes")
    found = written(_blocks(probed).groupBy("label", "width", "list", "part", "query_part")
                    .applyInArrow(_compare(quantiser, cosine, reach), "a long, b long, links long"), "vector-links")
    links = found.groupBy("a").agg(F.sum("links").alias("links"))
    classes = (distinct.join(links, distinct.id == links.a, "left").join(components(found.where("a <> b")), F.col("id") == F.col("node"), "left")
               .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    result = (rows.join(classes, ["label", "vector"], "left")
              .select("id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")))
    return result.select(F.col("id").alias(id), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
