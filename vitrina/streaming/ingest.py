"""Incremental loads with Structured Streaming.

Each stream reads an input table as a file stream and hands every micro-batch to
``foreachBatch``. A batch is published with dynamic partition overwrite, so a batch replayed after
a failure rewrites the same partitions; the checkpoint records which input files were consumed,
so a restart neither loses nor repeats one. ``trigger(availableNow=True)`` processes what is there
and stops, which suits scheduled runs; a continuous deployment uses a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import frontier as fr
from vitrina.operators import offers as of
from vitrina.operators.joins import bounded_broadcast
from vitrina.operators.publish import DATA_TABLES, publish, read_table, write_table
from vitrina.plans import crawl as cr
from vitrina.plans import feeds as fl
from vitrina.session import input_tag, job_dir, stage
from vitrina.sources import feeds as fd
from vitrina.sources import tables


def _stream(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    schema = spark.read.parquet(tables.table_path(base, name)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{base.rstrip('/')}/{name}*.parquet")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---------------------------------------------------------------------------------------------
# Capture runs from manifests
# ---------------------------------------------------------------------------------------------

def publish_due_runs(batch: DataFrame, spark: SparkSession, base: str, targets: list[str], seed: int,
                     loaded_at: str) -> None:
    """Publish the finished capture runs listed in one batch of manifests, each exactly once.

    A run is done when every target has its statuses, which are written last; a run that a crash
    left half-published is published anew.
    """
    due = batch.where((F.col("source") == "captures") & F.col("finished_at").isNotNull()).select("run_id").distinct()
    if all(_exists(spark, f"{target}/runs") for target in targets):
        done = due
        for target in targets:
            done = done.join(read_table(spark, target, "runs").where(F.size("statuses") > 0), "run_id", "left_semi")
        due = due.join(done, "run_id", "left_anti")
    due = stage(due)
    if due.isEmpty():
        return
    captures = tables.read_captures(spark, base).join(bounded_broadcast(due), "run_id", "left_semi")
    c = cr.Crawl(captures, tables.read_seeds(spark, base), materialize=True)
    load, _ = cr.catalog_tables(c, seed, loaded_at)
    publish(load, targets)


def incremental_ingest(spark: SparkSession, base: str, seed: int = cr.DEFAULT_SAMPLE_SEED,
                       loaded_at: str | None = None, targets: list[str] | None = None,
                       checkpoint: str | None = None) -> DataFrame:
    """Stream the run manifests and publish every finished capture run once; return its offers."""
    root = job_dir(spark, input_tag(base), "incremental_ingest")
    targets = targets or [f"{root}/target_1", f"{root}/target_2"]
    checkpoint = checkpoint or f"{root}/checkpoint"
    stamp = loaded_at or cr.default_loaded_at(tables.read_captures(spark, base, with_html=False))
    stream = _stream(spark, base, "crawl_manifests")
    _run(stream.writeStream.foreachBatch(
        lambda b, _id: publish_due_runs(b, spark, base, targets, seed, stamp)), checkpoint)
    due = tables.read_manifests(spark, base).where(
        (F.col("source") == "captures") & F.col("finished_at").isNotNull()
    ).select("run_id").distinct()
    if not _exists(spark, f"{targets[0]}/runs"):
        return spark.createDataFrame([], cr.PUBLISHED_OFFER_SCHEMA)
    offers = read_table(spark, targets[0], "offers", cr.PUBLISHED_OFFER_SCHEMA).join(due, "run_id", "left_semi")
    return offers.select(*of.OFFER_COLUMNS, "snapshot_id")


# ---------------------------------------------------------------------------------------------
# Feed files as they land
# ---------------------------------------------------------------------------------------------

GATE_TABLE = "feed_gate"


# All batches of a stream belong to one load; each batch has partitions of its own.
STREAM_LOAD = "stream"


# Expected feeds that haven't arrived lie in a partition beside those of the batches.
ABSENT = -1


def load_feed_batch(batch: DataFrame, batch_id: int, spark: SparkSession, manifests: DataFrame, targets: list[str], seed: int, loaded_at: str) -> None:
    """Validate and load the files of one batch; then refresh the statuses and missing feeds of the runs they touch.

    Whatever a batch writes lies in partitions named after it. A batch that is run again after a
    crash, at any point and in any target, overwrites them with the same rows.
    """
    root, fresh = targets[0], batch
    if _exists(spark, f"{root}/{GATE_TABLE}"):
        seen = _gate(spark, root).where(F.col("batch") != batch_id).select("path")
        fresh = batch.join(seen, "path", "left_anti")
    fresh = stage(fresh)
    if fresh.isEmpty():
        return
    load, plan = fl.load_tables(fresh, None, seed, loaded_at)
    gate = plan.checked.select("run_id", "shop", "path", "written_at", F.lower("name").alias("shop_key"), "reason").join(
        plan.gate.select("path", "passed", "warnings", "errors", (F.col("n_elements") - 1).alias("n_offers")), "path", "left"
    ).withColumn("batch", F.lit(batch_id))
    gate = stage(gate)
    for target in targets:
        for name in DATA_TABLES:
            write_table(load.get(name).withColumn("batch", F.lit(batch_id)), target, name, STREAM_LOAD, "batch")
        (gate.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "run_id").parquet(f"{target}/{GATE_TABLE}"))
    touched = fresh.select("run_id").distinct()
    known = _gate(spark, root).join(touched, "run_id", "left_semi")
    passed = known.where(F.col("reason").isNull()).groupBy("run_id", "shop_key").agg(F.bool_and("passed").alias("passed"))
    statuses = passed.groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("shop_key", "passed")))).alias("statuses")
    )
    runs = known.groupBy("run_id").agg(F.min("written_at").alias("started_at")).join(statuses, "run_id", "left").select(
        "run_id", "started_at", F.coalesce("statuses", F.create_map().cast("map<string,boolean>")).alias("statuses")
    )
    runs = stage(runs)
    absent = fd.missing_feeds(known, manifests).join(touched, "run_id", "left_semi").withColumns(
        {"logged_at": F.lit(loaded_at).cast("timestamp"), "batch": F.lit(ABSENT)}
    )
    absent = stage(absent)
    for target in targets:
        write_table(absent, target, "quarantine", STREAM_LOAD, "batch")
        write_table(runs, target, "runs", STREAM_LOAD)


GATE_SCHEMA = (
    "shop string, path string, written_at timestamp, shop_key string, reason string, passed boolean, warnings int, errors int, "
    "n_offers int, batch long, run_id string"
)


def _gate(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(GATE_SCHEMA).parquet(f"{target}/{GATE_TABLE}")


def streamed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table of the feed stream.

    Offers and snapshots of a shop whose later feed failed don't count, nor do feeds once missing that came later.
    """
    rows = read_table(spark, target, name)
    if name == "quarantine":
        arrived = _gate(spark, target).select("run_id", "shop", F.lit(True).alias("arrived")).distinct()
        return rows.join(arrived, ["run_id", "shop"], "left").where("path is not null or arrived is null").select(rows.columns)
    if name not in ("offers", "shop_snapshots"):
        return rows
    passed = read_table(spark, target, "runs").select("run_id", F.explode("statuses").alias("shop", "passed")).where("passed")
    return rows.join(passed, ["run_id", "shop"], "left_semi")


def feed_stream_load(spark: SparkSession, base: str, seed: int = cr.DEFAULT_SAMPLE_SEED,
                     loaded_at: str | None = None, targets: list[str] | None = None,
                     checkpoint: str | None = None) -> DataFrame:
    """Load feed files as a stream; return the verdict per run and shop over all loaded files."""
    root = job_dir(spark, input_tag(base), "feed_stream_load")
    targets = targets or [f"{root}/target_1", f"{root}/target_2"]
    checkpoint = checkpoint or f"{root}/checkpoint"
    stamp = loaded_at or fl.default_loaded_at(tables.read_feeds(spark, base).select("written_at"))
    stream = _stream(spark, base, "feed_files")
    manifests = tables.read_manifests(spark, base)
    _run(stream.writeStream.foreachBatch(lambda b, number: load_feed_batch(b, number, spark, manifests, targets, seed, stamp)), checkpoint)
    if not _exists(spark, f"{targets[0]}/{GATE_TABLE}"):
        return fl.verdicts(spark.createDataFrame([], GATE_SCHEMA))
    return fl.verdicts(_gate(spark, targets[0]).where(F.col("reason").isNull()))


# ---------------------------------------------------------------------------------------------
# Offers while captures arrive
# ---------------------------------------------------------------------------------------------

EXTRACTED_TABLE = "extracted_pages"
STREAMED_OFFER_SCHEMA = cr.PUBLISHED_OFFER_SCHEMA.removesuffix(", snapshot_id string")


def extract_capture_batch(batch: DataFrame, spark: SparkSession, base: str, out: str) -> None:
    """Extract the pages of one batch, then rebuild the offers of the runs the batch touches.

    Extracted fields are appended (a replayed batch only adds copies, which the page choice
    ignores); offers and rejects of the touched runs are recomputed from all pages seen so far and
    replace those runs' partitions.
    """
    seeds = tables.read_seeds(spark, base)
    extracted = fr.extracted_pages(batch, seeds)
    extracted.write.mode("append").partitionBy("run_id").parquet(f"{out}/{EXTRACTED_TABLE}")
    touched = batch.select("run_id").distinct()
    seen = spark.read.schema(extracted.schema).parquet(f"{out}/{EXTRACTED_TABLE}").join(touched, "run_id", "left_semi")
    pages = fr.choose_pages(seen.select(*fr.PAGE_COLUMNS, "fields"))
    pages = pages.join(fr.crawl_runs(pages), "run_id", "left_semi")
    cards = fr.request_dedup(fr.listing_entries(pages))
    evaluated = of.evaluate_offers(fr.card_detail_join(cards, pages))
    accepted = of.accepted(evaluated).select(*of.OFFER_COLUMNS)
    rejects = of.rejected(evaluated).select("run_id", "shop", "url", "capture_id", F.col("reject_reason").alias("reason"))
    for name, df in (("stream_offers", accepted), ("stream_rejects", rejects)):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{out}/{name}"))


def capture_stream_offers(spark: SparkSession, base: str, max_files: int | None = None,
                          target: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Extract offers from captured pages as a stream; return the offers standing at the end."""
    root = job_dir(spark, input_tag(base), "capture_stream_offers")
    out = target or f"{root}/output"
    checkpoint = checkpoint or f"{root}/checkpoint"
    stream = _stream(spark, base, "page_captures", max_files)
    _run(stream.writeStream.foreachBatch(lambda b, _id: extract_capture_batch(b, spark, base, out)), checkpoint)
    if not _exists(spark, f"{out}/stream_offers"):
        return spark.createDataFrame([], STREAMED_OFFER_SCHEMA)
    return spark.read.schema(STREAMED_OFFER_SCHEMA).parquet(f"{out}/stream_offers").select(*of.OFFER_COLUMNS)
