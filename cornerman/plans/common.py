"""Loading a folder of tables for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cornerman import schemas
from cornerman.sources.tables import read_optional, read_table


def history(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_optional(spark, root, name) for name in schemas.HISTORY}


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
