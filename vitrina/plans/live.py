"""The live catalogue: what every crawl and refresh adds to it, updates and removes.

A crawl publishes the whole catalogue of a shop again and never says what is gone. These jobs turn
the runs into changes and keep one current catalogue by applying them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.plans.crawl import default_targets, load_crawl
from vitrina.plans.products import CONTENT, published_offers, refresh_offers
from vitrina.session import empty_table, stage

CONTENT_SCHEMA = (
    "title string, list_price_text string, sale_price_text string, currency string, product_type string, "
    "brand_key string, model_key string, sold_out boolean, quantity int"
)
OFFER = ["shop", "url"]


def catalog_changes(spark: SparkSession, base: str, target: str | None = None) -> DataFrame:
    """The changes of every run to an empty catalogue, applied to the live catalogue in ``target``.

    A crawl adds and updates the offers it publishes and removes those its listings no longer hold;
    a refresh only updates. Applying the same runs again leaves the live catalogue as it is.
    """
    c = load_crawl(spark, base)
    content = F.struct(*CONTENT).alias("content")
    offers = stage(published_offers(c).select("run_id", "shop", F.col("canonical_url").alias("url"), content))
    cards = c.cards.select("run_id", "shop", F.col("canonical_url").alias("url"))
    listed = cards.join(offers.select("run_id", "shop").distinct(), ["run_id", "shop"], "left_semi").join(offers, ["run_id", *OFFER], "left")
    refreshed = refresh_offers(spark, base).select("run_id", *OFFER, content)
    starts = c.captures.groupBy("run_id").agg(F.min("fetched_at").alias("started"))
    changes = stage(live_changes(starts, listed, refreshed))
    apply_changes(changes, target or default_targets(spark, base, "catalog_changes", 1)[0])
    return changes.select("run_id", *OFFER, "change", *CONTENT)


def live_changes(starts: DataFrame, listed: DataFrame, refreshed: DataFrame) -> DataFrame:
    """What each run changes, in the order of ``started``, then ``run_id``.

    ``listed`` holds every URL that a publishing shop lists in a crawl, with the offer's ``content``,
    or null where its page gave none; ``refreshed`` the offers of refreshes. The crawls of a shop are
    numbered, so a removal is found as a gap in the numbers of an offer's crawls: the work follows the
    offers listed, not offers times runs.
    """
    time = ["started", "run_id"]
    seen = listed.withColumn("crawled", F.lit(True)).unionByName(refreshed.withColumn("crawled", F.lit(False))).join(starts, "run_id")
    runs = stage(seen.select("shop", *time, "crawled").distinct().withColumn(
        "crawl", F.sum(F.col("crawled").cast("int")).over(Window.partitionBy("shop").orderBy(*time))
    ))
    history = Window.partitionBy(*OFFER).orderBy(*time)
    seen = seen.join(runs.select("shop", "run_id", "crawl"), ["shop", "run_id"])
    # A refresh counts only while the shop's latest crawl lists the offer.
    seen = seen.withColumn("last_listed", F.last(F.when(F.col("crawled"), F.col("crawl")), ignorenulls=True).over(history)).where("last_listed = crawl")
    returns = seen.withColumn("returns", (F.col("crawl") - F.lag("crawl").over(history) > 1).cast("int"))
    spells = returns.withColumn("spell", F.coalesce(F.sum("returns").over(history), F.lit(0)))
    # Within a spell of listings the offer goes live with the first page that gives one.
    spell = Window.partitionBy(*OFFER, "spell").orderBy(*time)
    live = stage(
        spells.withColumn("live", F.bool_or(F.col("crawled") & F.col("content").isNotNull()).over(spell)).where("live")
        .select(*OFFER, *time, "crawl", "spell", "content")
    )
    previous = F.lag("content").over(spell)
    given = live.where("content is not null").withColumn(
        "change", F.when(previous.isNull(), "added").when(~F.col("content").eqNullSafe(previous), "updated")
    ).where("change is not null").select(*time, *OFFER, "change", "content.*")
    removed = (
        live.groupBy(*OFFER, "spell").agg((F.max("crawl") + 1).alias("crawl"))
        .join(runs.where("crawled").select("shop", "crawl", *time), ["shop", "crawl"])
        .select(*time, *OFFER, F.lit("removed").alias("change"))
    )
    return given.unionByName(removed, allowMissingColumns=True)


def apply_changes(changes: DataFrame, target: str) -> DataFrame:
    """Apply ``changes`` to the live catalogue in ``target`` and return it as then stored.

    The last change of each offer decides. The catalogue is written as a new version, which counts
    once it is recorded: readers see the old one until then, and a failed attempt is written over.
    """
    spark, root = changes.sparkSession, target.rstrip("/")
    spark.range(0).select(F.col("id").cast("int").alias("version")).write.mode("append").parquet(f"{root}/live_versions")
    version = (_version(spark, root) or 0) + 1
    latest = changes.groupBy(*OFFER).agg(
        F.max_by(F.struct("change", *CONTENT), F.struct("started", "run_id")).alias("latest")
    ).select(*OFFER, "latest.*")
    kept = live_catalog(spark, root).join(latest, OFFER, "left_anti")
    current = kept.unionByName(latest.where("change != 'removed'").drop("change"))
    current.write.mode("overwrite").parquet(f"{root}/live_offers/{version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{root}/live_versions")
    return live_catalog(spark, root)


def live_catalog(spark: SparkSession, target: str) -> DataFrame:
    """The live catalogue in ``target``, one row per offer; empty before the first changes."""
    root, schema = target.rstrip("/"), f"shop string, url string, {CONTENT_SCHEMA}"
    version = _version(spark, root)
    if version is None:
        return empty_table(spark, schema)
    return spark.read.schema(schema).parquet(f"{root}/live_offers/{version}")


def _version(spark: SparkSession, root: str) -> int | None:
    return spark.read.schema("version int").parquet(f"{root}/live_versions").agg(F.max("version")).first()[0]
