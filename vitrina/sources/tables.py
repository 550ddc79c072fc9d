"""Typed reads of the input tables.

Each reader selects only the columns a job names, so Parquet column pruning applies, and casts to
the schema the jobs rely on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CAPTURE_COLUMNS = {
    "capture_id": "bigint",
    "run_id": "string",
    "shop": "string",
    "url": "string",
    "status": "int",
    "location": "string",
    "fetched_at": "timestamp",
    "html": "string",
}
SEED_COLUMNS = {
    "shop": "string",
    "seed_pos": "int",
    "seed_url": "string",
    "product_type": "string",
    "page_suffix": "string",
}
FEED_COLUMNS = {"path": "string", "run_id": "string", "shop": "string", "written_at": "timestamp", "body": "string"}
MANIFEST_COLUMNS = {
    "run_id": "string",
    "source": "string",
    "started_at": "timestamp",
    "finished_at": "timestamp",
    "location": "string",
    "listed_at": "timestamp",
}
RULE_COLUMNS = {"host": "string", "prefix": "string", "allow": "boolean"}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def _read(spark: SparkSession, base: str, name: str, columns: dict[str, str]) -> DataFrame:
    """Read a table; times are read and written as UTC in the session from here on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.read.parquet(table_path(base, name))
    return df.select([F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_captures(spark: SparkSession, base: str, with_html: bool = True) -> DataFrame:
    cols = dict(CAPTURE_COLUMNS)
    if not with_html:
        cols.pop("html")
    return _read(spark, base, "page_captures", cols)


def read_seeds(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "shop_seeds", SEED_COLUMNS)


def read_feeds(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "feed_files", FEED_COLUMNS)


def read_manifests(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "crawl_manifests", MANIFEST_COLUMNS)


def read_rules(spark: SparkSession, base: str) -> DataFrame:
    return _read(spark, base, "robots_rules", RULE_COLUMNS)
