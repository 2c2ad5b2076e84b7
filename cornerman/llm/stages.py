"""Cutting long jobs: intermediate rows are written to the cluster's shared folder, and few of them may be broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from cornerman.sources.store import run_dir

# Up to so many narrow rows are broadcast: about 50 MB.
BROADCAST_ROWS = 2_000_000
# Spark setting: delete the shuffle files of a query as soon as it ends.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write the rows once and read them back, so a lost executor costs no recomputation.

    What was shuffled for a write is of no use after it. It is deleted at once, or the shuffles of
    all steps of a long job would lie on the disks together.
    """
    spark = df.sparkSession
    path = run_dir(spark, name)
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_few(rows: DataFrame) -> DataFrame:
    """Narrow rows for a join with texts: every task gets them while they are few, else both sides are shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
