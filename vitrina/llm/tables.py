"""Intermediate tables in the shared folder, and running totals that no single task computes alone."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import job_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    Later steps then read columns from files instead of repeating the work, also after an executor
    is lost. The files lie in a folder named after the application and stay until the cluster's
    clean-up of its checkpoint folder removes them.
    """
    spark = df.sparkSession
    path = job_dir(spark, "staged", spark.sparkContext.applicationId, f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small(ids: DataFrame, limit: int = 1_000_000) -> DataFrame:
    """Broadcast a table of ids after checking that it has at most ``limit`` rows of 16 bytes."""
    ids = written(ids, "ids")
    return F.broadcast(ids) if ids.count() <= limit else ids


def with_running_total(
    rows: DataFrame, name: str, value: Column, groups: list[str], steps: list[str], order: list[Column]
) -> DataFrame:
    """Add the sum of ``value`` over the rows before each row of its group.

    Rows are ordered by the columns ``steps`` and then by ``order``. One task sorts the rows of one
    step only; the totals of whole steps are summed apart, so a group may be larger than any task.
    Columns in ``groups`` and ``steps`` hold no nulls.
    """
    keys = [*groups, *steps]
    before = Window.partitionBy(*groups).orderBy(*steps).rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_step"))
    starts = totals.select(*keys, F.coalesce(F.sum("_step").over(before), F.lit(0)).alias("_start"))
    placed = rows.withColumn(name, F.coalesce(F.sum(value).over(within), F.lit(0)))
    return placed.join(starts, keys).withColumn(name, F.col(name) + F.col("_start")).drop("_start")
