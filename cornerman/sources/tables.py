"""Table sources and sinks.

History lives in one folder per run, one Parquet table per name
(`<root>/<name>.parquet`). CSV is an export format with fixed schemas on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from cornerman import schemas

# Session setting: number of tasks that parse pages and documents; unset, one per input split.
PARSE_TASKS = "spark.cornerman.parseTasks"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared columns and types.

    The schema is given to the reader, so nothing is inferred from file footers
    and the plan starts with the declared columns; Parquet's own type widening
    covers files written with narrower types.
    """
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(root, name))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by `keys` to as many tasks as the session setting `PARSE_TASKS` names.

    Expensive per-row work (page parsing, JSON documents) runs one task per input
    split. That suits large tables, so without the setting rows stay where they are
    and no page body is shuffled. Tables written as one file can set it to get more tasks.
    """
    tasks = df.sparkSession.conf.get(PARSE_TASKS, None)
    return df.repartition(int(tasks), *keys) if tasks else df


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path))


def read_optional(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A missing history table reads as empty with its full schema.

    Each table defaults on its own, so one missing table never blanks another.
    Landed pages are required: a missing page table is an error.
    """
    if name == "landed_pages":
        return read_table(spark, root, name)
    try:
        return read_table(spark, root, name)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e) and "does not exist" not in str(e):
            raise
        return spark.createDataFrame([], schemas.TABLES[name])


def history_inventory(spark: SparkSession, root: str) -> DataFrame:
    """One row per history table: present, row count (0 when absent), declared column count.

    Landed pages must exist; their absence raises instead of reading as empty.
    """
    read_table(spark, root, "landed_pages").schema  # fails fast when pages are missing
    parts = []
    for name in schemas.HISTORY:
        present = table_exists(spark, root, name)
        df = read_optional(spark, root, name)
        ncols = len(schemas.TABLES[name].fields)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("table_name"),
                F.lit(present).alias("present"),
                F.col("row_count").cast("bigint").alias("row_count"),
                F.lit(ncols).cast("int").alias("column_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def stage_in(folder: str):
    """A stage for ingest jobs: added rows of table T are written once to
    `<folder>/T.parquet`, in the table's declared columns, and read back."""
    def stage(df: DataFrame, table: str) -> DataFrame:
        schema = schemas.TABLES[table]
        path = f"{folder}/{table}.parquet"
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(path)
        return df.sparkSession.read.schema(schema).parquet(path)
    return stage


def write_csv(df: DataFrame, path: str, quote_all: bool = False) -> None:
    """Headed CSV with minimal quoting (or every field quoted).

    Read back, both nulls and empty strings come back as null.
    """
    (df.write.mode("overwrite")
       .option("header", True).option("escape", '"').option("quoteAll", quote_all)
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .csv(path))


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV with a fixed schema: no inference, so ids stay strings."""
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("mode", "FAILFAST")
            .csv(path))


def all_strings(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
