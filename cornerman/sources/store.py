"""Where jobs write: a run folder under the cluster's shared checkpoint folder.

The folder comes from `spark.checkpoint.dir`. Only a local session without that
setting gets a fresh private folder, so tests and single-machine runs work too.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    conf = spark.sparkContext.getConf()
    base = conf.get("spark.checkpoint.dir", None)
    if not base:
        try:
            base = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            base = None
    if not base:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            return current
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="cornerman-")
    spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job`; runs never overwrite each other."""
    return f"{shared_dir(spark)}/cornerman/{job}/{uuid.uuid4().hex}"
