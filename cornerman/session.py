"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

from cornerman.sources.tables import PARSE_TASKS

# Settings every job relies on: UTC timestamps, adaptive execution (runtime join
# choice, partition coalescing and skew splitting) and Arrow for pandas interop.
# Fight pages and stored fights carry 72 corner statistics; whole-stage code
# generation stops at 100 output fields by default, and the page parsers run about
# twice as fast when it covers them.
JOB_CONF = {
    "spark.sql.codegen.maxFields": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cornerman") -> SparkSession:
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g")
               # Tables on one machine are often single files.
               .config(PARSE_TASKS, str(cores)))
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
