"""Connected components of a link table, by rounds of joins.

Every round points each node's larger neighbours, then its smaller ones, at the
smallest node seen next to it. Chains shrink exponentially, so the number of
rounds follows the logarithm of the longest chain, and no round holds more rows
than there are links. Links never leave the cluster; only two totals do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cornerman.llm.stages import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """`links` has (a, b) with a > b. Point neighbours of each node at its smallest neighbour."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    joined = links.join(smallest, "a")
    if larger:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                                                F.struct("a", F.col("least").alias("b")))).alias("link")).select("link.*")
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node in `links` (a, b) but the smallest of each component.

    The component is the smallest node that links reach. Links may repeat, point
    either way or join a node with itself; nulls link nothing.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .where("a > b").distinct(), "links")
    totals = None
    while True:
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == totals or not found[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        totals = found
        links = written(_star(_star(links, larger=True), larger=False), "links")
