"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs rely on: UTC timestamps, adaptive execution (partition coalescing and skew
# splitting at run time) and Arrow batches for the HTML extractor. Pages run to tens of kilobytes,
# so a batch of 500 pages stays in the tens of megabytes inside a Python worker.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
}


def build_session(master: str | None = None, app_name: str = "vitrina", **extra: str) -> SparkSession:
    """Create (or reuse) a session with the settings the catalogue jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **extra}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-shared folder named by ``spark.checkpoint.dir``.

    A local session may leave the setting out; its warehouse folder then serves. A cluster session
    may not: executors could not read what others wrote.
    """
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        base = warehouse.rstrip("/") + "/_vitrina_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def stage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` once in the shared checkpoint folder and cut its lineage.

    Used where one expensive intermediate (parsed pages, evaluated offers) feeds several outputs:
    every later action reads the checkpoint files instead of re-running the plan, and a lost
    executor costs a re-read of those files, not a re-parse of the pages.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """A table without rows. Unlike a frame of an empty list, it starts no Python workers."""
    return spark.range(0).select(F.from_json(F.lit("{}"), schema).alias("row")).select("row.*")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs under the shared folder."""
    return "/".join([shared_dir(spark), "vitrina", *parts])


def input_tag(path: str) -> str:
    """Short stable tag naming an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(os.path.abspath(path).encode()).hexdigest()[:10]
