"""Publishing sinks: run records, shop snapshots, offers, issues and quarantine, as Parquet.

Each table is partitioned by run (offers by run and shop) and written with dynamic partition
overwrite, so a retried run replaces its own partitions and leaves other runs alone. Every row also
names the load that wrote it, and a run's record names the load that counts: rows that an earlier
load of the run left in a partition the new one has nothing for are never read again. The order
follows the lack of transactions in plain files: a run record with empty statuses first, then the
data tables, and the run's statuses last; readers trust only shops whose status is true.

With several targets, the first target is written from the plan and every further target is
copied from the files just written, which cuts the lineage instead of recomputing it.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitrina.session import stage

TABLE_PARTITIONS = {
    "runs": ("run_id",),
    "shop_snapshots": ("run_id",),
    "offers": ("run_id", "shop"),
    "issues": ("run_id",),
    "quarantine": ("run_id",),
}
DATA_TABLES = ("shop_snapshots", "offers", "issues", "quarantine")
RUN_SCHEMA = "run_id string, started_at timestamp, statuses map<string,boolean>"


@dataclass
class LoadTables:
    """The tables one load publishes."""

    runs: DataFrame
    shop_snapshots: DataFrame
    offers: DataFrame
    issues: DataFrame
    quarantine: DataFrame

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)


def write_table(df: DataFrame, target: str, name: str, load_id: str, *more_partitions: str) -> None:
    """Replace the partitions ``df`` holds in ``target/name``, as rows of the load ``load_id``."""
    (
        df.withColumn("load_id", F.lit(load_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*TABLE_PARTITIONS[name], *more_partitions)
        .parquet(f"{target.rstrip('/')}/{name}")
    )


def read_table(spark: SparkSession, target: str, name: str, schema: StructType | str | None = None) -> DataFrame:
    """A published table: the rows of each run's current load.

    With ``schema``, a table written without rows reads back empty.
    """
    root = target.rstrip("/")
    runs = spark.read.schema(f"{RUN_SCHEMA}, load_id string").parquet(f"{root}/runs")
    if name == "runs":
        return runs.drop("load_id")
    reader = spark.read
    if schema is not None:
        fields = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        reader = reader.schema(StructType([*fields.fields, StructField("load_id", StringType())]))
    rows = reader.parquet(f"{root}/{name}")
    columns = [c for c in rows.columns if c not in ("load_id", "batch")]
    return rows.join(runs.select("run_id", "load_id"), ["run_id", "load_id"], "left_semi").select(columns)


def opened_runs(runs: DataFrame) -> DataFrame:
    """The run records as written before any feed is read: empty statuses."""
    return runs.withColumn("statuses", F.create_map().cast("map<string,boolean>"))


def _all(jobs: list) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        for f in [pool.submit(job) for job in jobs]:
            f.result()


def open_load(runs: DataFrame, targets: list[str]) -> str:
    """Record the runs of a new load in every target, with empty statuses, and name the load.

    From here on the targets show nothing of earlier loads of these runs.
    """
    load_id = uuid.uuid4().hex
    _all([lambda t=t: write_table(opened_runs(runs), t, "runs", load_id) for t in targets])
    return load_id


def publish(tables: LoadTables, targets: list[str], load_id: str | None = None) -> None:
    """Write one load to every target: run records, data tables, then statuses.

    ``load_id`` comes from ``open_load`` when the caller has recorded the runs before reading their
    data. Writes within a step are independent and run as concurrent jobs; the steps stay in order.
    """
    spark = tables.runs.sparkSession
    runs = stage(tables.runs)
    load_id = load_id or open_load(runs, targets)
    first, rest = targets[0], targets[1:]
    _all([lambda n=n: write_table(tables.get(n), first, n, load_id) for n in DATA_TABLES])

    def copy(t: str, name: str) -> None:
        written = read_table(spark, first, name, tables.get(name).schema)
        write_table(written.join(runs.select("run_id"), "run_id", "left_semi"), t, name, load_id)

    _all([lambda t=t, n=n: copy(t, n) for t in rest for n in DATA_TABLES])
    _all([lambda t=t: write_table(runs, t, "runs", load_id) for t in targets])


def published(spark: SparkSession, target: str, name: str, runs: DataFrame,
              schema: StructType | str | None = None) -> DataFrame:
    """Rows of one published table for the given runs, read back from the target."""
    return read_table(spark, target, name, schema).join(runs.select("run_id"), "run_id", "left_semi")


def table_counts(spark: SparkSession, targets: list[str], tables: LoadTables) -> DataFrame:
    """Rows per target and table for the load's runs, as read back from the files.

    Rejected pages and feeds aren't part of the load's results and aren't counted.
    """
    frames = []
    for t in targets:
        for name in ("runs", "shop_snapshots", "offers", "issues"):
            n = published(spark, t, name, tables.runs, tables.get(name).schema).groupBy().count()
            frames.append(n.select(F.lit(t).alias("target"), F.lit(name).alias("table_name"),
                                   F.col("count").cast("bigint").alias("row_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def write_rejects(rejects: DataFrame, runs: DataFrame, target: str) -> None:
    """Replace what ``target`` holds of the rejects of ``runs``; other runs keep theirs.

    ``rejects`` has any columns besides ``run_id``. Rejects have load records of their own, written
    last, so the run records of ``target`` and whatever else it holds stay as they are. A run that has
    no rejects any more loses its old ones by its new record.
    """
    load_id = F.lit(uuid.uuid4().hex).alias("load_id")
    for rows, name in ((rejects.select("*", load_id), "rejects"), (runs.select("run_id", load_id).distinct(), "reject_loads")):
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("run_id").parquet(f"{target.rstrip('/')}/{name}")


def read_rejects(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The current rejects of every run that ``write_rejects`` has seen."""
    root, load = target.rstrip("/"), StructField("load_id", StringType())
    loads = spark.read.schema("load_id string, run_id string").parquet(f"{root}/reject_loads")
    rows = spark.read.schema(StructType([*schema.fields, load])).parquet(f"{root}/rejects")
    return rows.join(loads, ["run_id", "load_id"], "left_semi").select(*schema.names)
