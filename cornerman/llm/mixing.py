"""Mix sources to target weights by balanced (cube) sampling.

Each source has a target number of words. A document is taken a whole number of
times; what is left of its source's rate is a probability. Probabilities move along
directions that leave both the expected words and the expected documents as they
are, until they reach 0 or 1 (the flight). In a block of documents all but a few end
there. The few left of every block meet in the next round of blocks, and a last dozen
or so per source is settled by trying all choices for the closest word total (the landing).

Blocks have a fixed size, so a source with a third of all documents is just more
blocks. All random choices follow from document ids: reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from cornerman.llm.stages import written

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_ROWS = 4096
# Documents of many sizes that wait for the landing, and those of each earlier block.
LANDING_ROWS = 12
HELD_ROWS = 4


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: `source_size`, `documents` and `target`, the words the mix should take.

    Sources in code point order, null last, weigh `weights`, repeating, and share the total
    size by weight. None gets more than `most` times its size; what is over goes to the
    others by weight. Sources with the least room for their weight fill up first, so one
    pass in that order finds who is full.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = (totals.withColumn("weight", F.get(cycle, nth % len(weights)))
               .withColumn("most", (most * F.col("source_size")).cast("double"))
               .withColumn("room", F.col("most") / F.col("weight")))
    by_room = Window.orderBy("room", F.col("source").asc_nulls_last())
    earlier, everyone = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    levels = weighed.withColumn("level", level).withColumn("full", F.col("level") > F.col("room"))
    shared = F.min(F.when(~F.col("full"), F.struct("room", F.col("source").isNull(), "source", "level"))).over(everyone)["level"]
    return levels.select("source", "source_size", "documents",
                         F.when(F.col("full"), F.col("most")).otherwise(F.least("most", shared * F.col("weight"))).alias("target"))


def fly(p: np.ndarray, sizes: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Move probabilities to 0 or 1, keeping their sum and their sum weighted by size, until two at most remain."""
    p, sizes, draws = p.tolist(), sizes.tolist(), draws.tolist()
    waiting = [i for i in range(len(p)) if 0 < p[i] < 1]
    open_rows, waiting = waiting[:3], waiting[3:][::-1]
    step = 0
    while len(open_rows) == 3:
        i, j, k = open_rows
        a, b, c = sizes[i], sizes[j], sizes[k]
        u = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
        up = min(((1 - p[r]) / d if d > 0 else -p[r] / d) for r, d in zip(open_rows, u) if d)
        down = min((p[r] / d if d > 0 else (p[r] - 1) / d) for r, d in zip(open_rows, u) if d)
        move = up if draws[step % len(draws)] * (up + down) < down else -down
        step += 1
        still = []
        for r, d in zip(open_rows, u):
            p[r] += move * d
            if p[r] < 1e-9 or p[r] > 1 - 1e-9:
                p[r] = float(round(p[r]))
            else:
                still.append(r)
        while len(still) < 3 and waiting:
            still.append(waiting.pop())
        open_rows = still
    return np.array(p)


def land(p: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Settle the last probabilities: the choice whose words, then documents, come closest to the expected."""
    rows = np.flatnonzero((p > 0) & (p < 1))
    choices = (np.arange(1 << len(rows))[:, None] >> np.arange(len(rows))) & 1
    words = np.abs(choices @ sizes[rows] - p[rows] @ sizes[rows])
    count = np.abs(choices.sum(axis=1) - p[rows].sum())
    p = p.copy()
    p[rows] = choices[np.lexsort([count, words])[0]]
    return p


def _sample(block_rows: int):
    def sample(block: pa.Table) -> pa.Table:
        last = block.column("documents")[0].as_py() <= block_rows
        block = block.sort_by([("order", "ascending"), ("size", "ascending")])
        sizes = block.column("size").to_numpy().astype(float)
        draws = np.random.default_rng(block.column("order").to_numpy().view(np.uint64)[:64]).random(len(sizes))
        p = block.column("p").to_numpy().copy()
        # The largest documents and some of all sizes wait for the landing: their sums lie close together.
        held = (LANDING_ROWS if last else HELD_ROWS) // 2
        by_size = np.argsort(-sizes, kind="stable")
        flying = np.ones(len(p), bool)
        flying[by_size[:held]] = False
        flying[by_size[np.linspace(0, len(p) - 1, held + 2)[1:-1].astype(int)]] = False
        p[flying] = fly(p[flying], sizes[flying], draws)
        return block.set_column(block.schema.get_field_index("p"), "p", pa.array(land(p, sizes) if last else p))
    return sample


def mix(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
        weights: Sequence[float] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per document: id, source, `size`, `source_size`, `target` of its source, `copies` and `taken` words.

    Size is the number of words between white space; a null text has none. `copies` is
    how often the mix takes the document, at most `most`; `taken` is copies times size.
    Repeated rows are documents of their own.
    """
    sizes = docs.select(F.col(id).alias("id"), F.col(source).cast("string").alias("source"),
                        F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
                        .cast("long").alias("size"), F.xxhash64(F.col(id), F.lit("mix")).alias("order"))
    sizes = written(sizes, "mix-sizes")
    targets = written(source_targets(sizes, weights, most), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    # One row per source: adaptive execution broadcasts it once measured, and splits a hot source if not.
    rows = (sizes.join(targets, sizes.source.eqNullSafe(targets.source)).drop(targets.source)
            .withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)))
    most_rows = targets.agg(F.max("documents")).first()[0] or 0
    settled = rows.where("p = 0")
    rows = rows.where("p > 0")
    while True:
        dealt = rows.withColumn("block", F.pmod(F.xxhash64("order"), F.ceil(F.col("documents") / F.lit(BLOCK_ROWS))).cast("long"))
        rows = written(dealt.groupBy("source", "block").applyInArrow(_sample(BLOCK_ROWS), dealt.schema), "mix-flight").drop("block")
        settled = settled.unionByName(rows.where("p = 0 OR p = 1"))
        if most_rows <= BLOCK_ROWS:
            break
        # Two rows of a block, at most, end their flight undecided.
        left = HELD_ROWS + 2
        rows = rows.where("p > 0 AND p < 1").withColumn("documents", left * F.ceil(F.col("documents") / F.lit(BLOCK_ROWS)))
        most_rows = left * -(-most_rows // BLOCK_ROWS)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return settled.select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                          copies.alias("copies"), (copies * F.col("size")).alias("taken"))
