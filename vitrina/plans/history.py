"""Views over accepted feeds: the current catalogue, cross-shop price comparison, price and stock
history, and approximate distinct counts per feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators.joins import bounded_broadcast
from vitrina.plans.feeds import TIME_FORMAT, conformed_offers, feed_load_plan
from vitrina.session import stage
from vitrina.sources import feeds as fd
from vitrina.sources import tables

# Relative standard deviation of the distinct-count sketch; well inside a 5% error bound.
DISTINCT_RSD = 0.01


def accepted_feeds(feeds: DataFrame) -> DataFrame:
    """The feeds that pass the gate, without their bodies: ``path``, ``run_id``, ``shop``, ``observed_at``."""
    return stage(feed_load_plan(feeds).passing.select(
        "path", "run_id", F.col("shop_key").alias("shop"),
        F.try_to_timestamp(F.col("last_update"), F.lit(TIME_FORMAT)).alias("observed_at"),
    ))


def accepted_offers(feeds: DataFrame, accepted: DataFrame) -> DataFrame:
    """Typed offers of the ``accepted`` feeds, first element per URL within a feed."""
    keys = bounded_broadcast(accepted.select("path", "shop", "observed_at"))
    offers = conformed_offers(feeds.join(keys.select("path"), "path", "left_semi")).join(keys, "path", "inner")
    first = offers.groupBy("path", "url").agg(F.min_by(F.struct(*offers.columns), F.col("pos")).alias("o"))
    return first.select("o.*")


def latest_catalog_frame(feeds: DataFrame) -> DataFrame:
    """Offers of the latest accepted feed of each shop; only those feeds are read."""
    accepted = accepted_feeds(feeds)
    latest = accepted.groupBy("shop").agg(F.max_by("path", F.struct("observed_at", "run_id")).alias("path"))
    return accepted_offers(feeds, accepted.join(latest, ["shop", "path"], "left_semi")).select(
        "shop", "run_id", "url", "title", "brand_key", "model_key", "list_price", "sale_price", "sold_out"
    )


def latest_catalog(spark: SparkSession, base: str) -> DataFrame:
    return latest_catalog_frame(tables.read_feeds(spark, base))


def cross_shop_match(spark: SparkSession, base: str) -> DataFrame:
    cat = latest_catalog_frame(tables.read_feeds(spark, base))
    priced = cat.withColumn("price", F.coalesce("sale_price", "list_price")).where(
        F.col("price").isNotNull()
        & (F.coalesce(F.col("brand_key"), F.lit("")) != "")
        & (F.coalesce(F.col("model_key"), F.lit("")) != "")
    )
    g = priced.groupBy("brand_key", "model_key").agg(
        F.count_distinct("shop").cast("int").alias("shops"),
        F.count("*").alias("offers"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.min_by("shop", F.struct("price", "shop")).alias("cheapest_shop"),
    )
    return g.where(F.col("shops") >= 2).withColumn(
        "spread", (F.col("max_price") - F.col("min_price")).cast("decimal(12,2)")
    )


def _history(spark: SparkSession, base: str) -> DataFrame:
    feeds = tables.read_feeds(spark, base)
    return accepted_offers(feeds, accepted_feeds(feeds))


def price_history(spark: SparkSession, base: str) -> DataFrame:
    h = _history(spark, base).withColumn("price", F.coalesce("sale_price", "list_price"))
    per_url = h.groupBy("shop", "url", "run_id").agg(
        F.min_by(F.struct("observed_at", "price", "sold_out"), F.struct("path", "pos")).alias("o")
    ).select("shop", "url", "run_id", "o.*")
    w = Window.partitionBy("shop", "url").orderBy("observed_at", "run_id")
    prev = F.lag("price").over(w)
    return per_url.select(
        "shop", "url", "run_id", "observed_at", "price", prev.alias("previous_price"), "sold_out",
    ).withColumn(
        "changed", F.when(F.col("price").isNotNull() & F.col("previous_price").isNotNull(),
                          F.col("price") != F.col("previous_price"))
    ).select("shop", "url", "run_id", "observed_at", "price", "previous_price", "changed", "sold_out")


def stock_history(spark: SparkSession, base: str) -> DataFrame:
    h = _history(spark, base)
    per_url = h.groupBy("shop", "url", "run_id").agg(
        F.min_by(F.struct("observed_at", "sold_out"), F.struct("path", "pos")).alias("o")
    ).select("shop", "url", "run_id", "o.*")
    w = Window.partitionBy("shop", "url").orderBy("observed_at", "run_id")
    rank = F.row_number().over(w)
    prev = F.lag("sold_out").over(w)
    event = (
        F.when(rank == 1, "new")
        .when(F.col("sold_out") & ~F.coalesce(prev, F.lit(False)), "sold_out")
        .when(prev & (F.col("sold_out") == F.lit(False)), "restocked")
        .otherwise("same")
    )
    return per_url.select("shop", "url", "run_id", "observed_at", "sold_out", event.alias("event"))


def distinct_models_approx(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct model and URL counts per run and shop (HyperLogLog++, partial aggregation)."""
    feeds = tables.read_feeds(spark, base)
    checked = fd.with_checks(fd.parse_feeds(feeds), 0).where(F.col("elements").isNotNull())
    offers = checked.select(
        "run_id", F.lower("name").alias("shop"), F.posexplode("elements").alias("pos", "record")
    ).where((F.col("pos") >= 1) & F.col("record").isNotNull())
    m = fd.record_map(F.col("record"))
    model = fd.record_text(m, "modelo")
    return offers.select(
        "run_id", "shop", F.when(model != "", model).alias("model"), fd.record_text(m, "linkProducto").alias("url")
    ).groupBy("run_id", "shop").agg(
        F.approx_count_distinct("model", DISTINCT_RSD).alias("models_est"),
        F.approx_count_distinct("url", DISTINCT_RSD).alias("urls_est"),
    )
