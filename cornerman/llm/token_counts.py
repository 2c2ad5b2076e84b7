"""Documents and their token counts in flat token files that have no index.

A token file is a sequence of fixed-width token ids in which an end-of-document id closes
every document. Files are read in blocks, each by any task, and every block is searched
for that id at once. A document that spans blocks is put together by a running maximum
over the blocks' last separators: one small row per block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from cornerman.llm.stages import written

BLOCK_TOKENS = 1 << 22
MOST_TASKS = 10_000


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address as Spark writes it, and the path there."""
    return fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", path))


def _scan(separator: int, width: int, block_tokens: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, block in zip(batch.column("path").to_pylist(), batch.column("block").to_pylist()):
                store, name = open_store(path)
                with store.open_input_file(name) as file:
                    data = file.read_at(block_tokens * width, block * block_tokens * width)
                tokens = np.frombuffer(data, f"<u{width}", count=len(data) // width)
                ends = np.flatnonzero(tokens == separator) + block * block_tokens
                yield pa.record_batch([pa.array([path]), pa.array([block], pa.int64()), pa.array([len(tokens)], pa.int64()),
                                       pa.array([ends], pa.list_(pa.int64()))], ["path", "block", "tokens", "ends"])
    return scan


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 2, pattern: str = "*.bin",
                     block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """Per document of the files in `folder`: `path`, `document` (counted from 0 in its file), `first_token`, `n_tokens`.

    `width` is the number of bytes of an unsigned little-endian id. The separator is not
    counted. Two separators in a row enclose an empty document; tokens after the last
    separator are a document too. Bytes after the last whole id are ignored.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
             .select("path", F.floor(F.col("length") / width).alias("total")).where("total > 0"))
    blocks = written(files.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("total") - 1) / block_tokens)))),
                     "token-blocks")
    tasks = min(MOST_TASKS, max(1, blocks.count()))
    scanned = written(blocks.select("path", "block").repartition(tasks, "path", "block")
                      .mapInArrow(_scan(separator, width, block_tokens), "path string, block long, tokens long, ends array<long>"), "token-ends")
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    summary = (scanned.select("path", "block", "tokens", F.size("ends").alias("found"), F.array_max("ends").alias("last"))
               .withColumn("begun", F.coalesce(F.max("last").over(earlier) + 1, F.lit(0)))
               .withColumn("before", F.coalesce(F.sum("found").over(earlier), F.lit(0)))
               .withColumn("is_last", F.lead("block").over(Window.partitionBy("path").orderBy("block")).isNull()))
    closed = (scanned.join(summary.select("path", "block", "begun", "before"), ["path", "block"])
              .select("path", "before", F.posexplode(F.zip_with(
                  "ends", F.concat(F.array("begun"), F.transform("ends", lambda e: e + 1)),
                  lambda end, start: F.struct(start.alias("first_token"), (end - start).alias("n_tokens")))))
              .where("col.n_tokens is not null")
              .select("path", (F.col("before") + F.col("pos")).alias("document"), "col.*"))
    start = F.coalesce(F.col("last") + 1, F.col("begun"))
    tail = (summary.where("is_last").withColumn("end", F.col("block") * block_tokens + F.col("tokens"))
            .select("path", (F.col("before") + F.col("found")).alias("document"), start.alias("first_token"), (F.col("end") - start).alias("n_tokens"))
            .where("n_tokens > 0"))
    return closed.unionByName(tail)
