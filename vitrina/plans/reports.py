"""Reports over all runs, crawled and fed: verdicts per shop, rejects as every target holds them, and fields that break."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.operators import quality as q
from vitrina.operators.profiles import SHOPS
from vitrina.operators.publish import read_rejects, write_rejects
from vitrina.plans.crawl import (
    DEFAULT_SAMPLE_SEED, Crawl, crawl_gate, default_targets, feed_records, key_order, load_crawl, record_values,
)
from vitrina.plans.feeds import feed_load_plan
from vitrina.session import stage
from vitrina.sources import feeds as fd
from vitrina.sources import tables

KEYS = ["run_id", "shop"]


def shop_run_summary(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """One row per run and shop: verdict, offers published, findings by severity, rejects by reason."""
    feeds, manifests = tables.read_feeds(spark, base), tables.read_manifests(spark, base)
    crawled = crawl_summary(load_crawl(spark, base, materialize=True), seed)
    return crawled.unionByName(feed_summary(feeds, manifests, seed))


def crawl_summary(c: Crawl, seed: int) -> DataFrame:
    """Verdicts of crawled shops; a shop without header or offers has none."""
    gate, found = crawl_gate(feed_records(c), seed)
    offers = c.offers.groupBy(*KEYS).agg(F.count(F.lit(1)).alias("offers"))
    findings = found.groupBy(*KEYS).agg(
        F.count_if(F.col("severity") == q.ERROR).alias("errors"), F.count_if(F.col("severity") == q.WARNING).alias("warnings")
    )
    judged = gate.join(offers, KEYS).join(findings, KEYS, "left")
    rejects = c.rejects.select(*KEYS, F.col("reject_reason").alias("reason"))
    return _summary("captures", c.pages.select("run_id"), judged, rejects)


def feed_summary(feeds: DataFrame, manifests: DataFrame, seed: int) -> DataFrame:
    """Verdicts of fed shops; one failing feed fails the shop, a feed set aside gives no verdict."""
    gate = feed_load_plan(feeds, seed).gate
    judged = gate.groupBy(*KEYS).agg(
        F.bool_and("passed").alias("passed"), F.sum(F.col("n_elements") - 1).alias("offers"),
        F.sum("errors").alias("errors"), F.sum("warnings").alias("warnings"),
    )
    runs = feeds.select("run_id").union(manifests.where("source = 'feeds'").select("run_id"))
    return _summary("feeds", runs, judged, fd.feed_quarantine(feeds, manifests, seed))


def _summary(source: str, runs: DataFrame, judged: DataFrame, rejects: DataFrame) -> DataFrame:
    every = runs.distinct().select("run_id", F.explode(F.array(*map(F.lit, SHOPS))).alias("shop"))
    reasons = rejects.groupBy(*KEYS, "reason").agg(F.count(F.lit(1)).alias("n")).groupBy(*KEYS).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("reason", "n")))).alias("rejects")
    )
    return every.join(judged, KEYS, "left").join(reasons, KEYS, "left").select(
        F.lit(source).alias("source"), *KEYS, "passed",
        F.when(F.col("passed"), F.col("offers")).otherwise(0).cast("bigint").alias("offers"),
        *(F.coalesce(name, F.lit(0)).cast("int").alias(name) for name in ("errors", "warnings")),
        F.coalesce("rejects", F.create_map().cast("map<string,bigint>")).alias("rejects"),
    )


def run_quarantine(spark: SparkSession, base: str, targets: list[str] | None = None) -> DataFrame:
    """Publish the rejected pages and feeds of every run to all targets and read them back."""
    c = load_crawl(spark, base, materialize=True)
    feeds, manifests = tables.read_feeds(spark, base), tables.read_manifests(spark, base)
    pages = c.rejects.select(*KEYS, F.lit("page").alias("kind"), F.col("url").alias("item"), F.col("reject_reason").alias("reason"))
    files = fd.feed_quarantine(feeds, manifests).select(*KEYS, F.lit("feed").alias("kind"), F.coalesce("path", F.lit("")).alias("item"), "reason")
    runs = [table.select("run_id") for table in (c.pages, feeds, manifests.where("source = 'feeds'"))]
    return republished(stage(pages.union(files)), reduce(DataFrame.union, runs), targets or default_targets(spark, base, "run_quarantine"))


def republished(rejects: DataFrame, runs: DataFrame, targets: list[str]) -> DataFrame:
    """Replace the rejects of ``runs`` in every target; return what each target then holds for all runs."""
    held = []
    for number, target in enumerate(targets, 1):
        write_rejects(rejects, runs, target)
        rows = read_rejects(rejects.sparkSession, target, rejects.schema)
        held.append(rows.select(F.lit(number).alias("target"), *KEYS, "kind", "item", "reason"))
    return reduce(DataFrame.union, held)


def field_breaks(spark: SparkSession, base: str, drop: float = 0.5) -> DataFrame:
    """Fields that a shop's pages stop giving from one crawl to the next.

    The gate checks one offer, so a selector that a redesign breaks goes unseen. Here a field breaks
    when the share of records that fill it falls below ``drop`` of that of the shop's crawl before.
    """
    c = load_crawl(spark, base)
    return broken_fields(filled_fields(c.evaluated), c.headers, drop)


def filled_fields(evaluated: DataFrame) -> DataFrame:
    """Per run, shop and field of its feed records: how many records there are and how many fill it.

    The field ``page`` stands for the product pages, filled by those that give an offer.
    """
    accepted = F.col("reject_reason").isNull()
    values = record_values()
    counts = evaluated.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(accepted).alias("offers"),
        *(F.count_if(accepted & ~F.coalesce(value, F.lit("null")).isin("null", '""', "[]", "{}", "[{}]")).alias(key) for key, value in values.items()),
    )

    def field(name: str, records: str, filled: str) -> F.Column:
        return F.struct(F.lit(name).alias("field"), F.col(records).alias("records"), F.col(filled).alias("filled"))

    fields = F.array(field("page", "pages", "offers"), *(field(key, "offers", key) for key in values))
    keys = F.create_map(*(part for shop in SHOPS for part in (F.lit(shop), F.array(*map(F.lit, ["page", *key_order(shop)])))))
    return counts.select(*KEYS, keys[F.col("shop")].alias("keys"), F.explode(fields).alias("one")).select(*KEYS, "keys", "one.*").where(
        "records > 0 and array_contains(keys, field)"
    ).drop("keys")


def broken_fields(fields: DataFrame, headers: DataFrame, drop: float) -> DataFrame:
    """Compare each field's share with that of the shop's latest earlier run that has the field."""
    before = Window.partitionBy("shop", "field").orderBy("last_update", "run_id")
    shares = fields.join(headers.select(*KEYS, "last_update"), KEYS).withColumn("share", F.col("filled") / F.col("records"))
    return shares.withColumn("previous_share", F.lag("share").over(before)).select(
        *KEYS, "field", "records", "filled", "share", "previous_share", (F.col("share") < drop * F.col("previous_share")).alias("broken")
    )
