"""Captured responses: distinct rows, the response a crawl uses, and what may go on to extraction.

A capture table can hold exact copies of a row (a batch stored twice) and several attempts for one
URL. The page bodies are the bulk of the data, so every step here that needs a shuffle moves only
metadata and a content hash, never ``html`` itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.urls import canonical_url

META_COLUMNS = ("capture_id", "run_id", "shop", "url", "status", "location", "fetched_at")

# Redirect statuses a crawl follows.
REDIRECT_STATUSES = (301, 302, 303, 307, 308)


def with_content_hash(captures: DataFrame) -> DataFrame:
    """Add ``html_md5`` and ``html_chars`` and drop the body itself."""
    return captures.select(
        *META_COLUMNS,
        F.md5(F.col("html")).alias("html_md5"),
        F.char_length("html").cast("int").alias("html_chars"),
    )


def capture_scan(captures: DataFrame) -> DataFrame:
    """One row per distinct capture row, with the page length in Unicode characters."""
    return with_content_hash(captures).dropDuplicates([*META_COLUMNS, "html_md5"]).drop("html_md5")


def latest_order() -> F.Column:
    """Ordering that picks the capture a crawl uses: latest fetch, then larger capture id."""
    return F.struct("fetched_at", "capture_id")


def capture_latest(captures: DataFrame) -> DataFrame:
    """Per run and exact URL with a status-200 capture: the latest such capture and the attempts.

    Rows with one capture id are copies of each other, so page bodies aren't read.
    """
    return (
        captures.groupBy("run_id", "url")
        .agg(
            F.max_by(F.when(F.col("status") == 200, F.struct("capture_id", "fetched_at")),
                     F.when(F.col("status") == 200, latest_order())).alias("best"),
            F.count_distinct("capture_id").cast("int").alias("attempts"),
        )
        .where(F.col("best").isNotNull())
        .select("run_id", "url", "best.capture_id", "best.fetched_at", "attempts")
    )


def with_url_key(df: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``url_key``: the URL without fragment and with its query parameters sorted."""
    return df.withColumn("url_key", canonical_url(F.col(url_col)))
