"""Loading staged shop feeds: validation by header and one sampled offer, the per-shop gate, and
publishing of accepted feeds as snapshots with offers, issues and run statuses.

The query functions at the end take ``(spark, base)`` and read ``feed_files`` (and
``crawl_manifests`` where runs are listed) under ``base``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions import jsonfmt as js
from vitrina.functions import text as tx
from vitrina.operators import quality as q
from vitrina.operators.joins import bounded_broadcast
from vitrina.operators.publish import LoadTables, open_load, publish, published, table_counts
from vitrina.plans.crawl import DEFAULT_SAMPLE_SEED, default_targets, set_aside, snapshot_key, typed_prices
from vitrina.session import stage
from vitrina.sources import feeds as fd
from vitrina.sources import tables

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass
class FeedLoad:
    """The frames of one feed load. Only ``feeds`` holds the bodies; the others have a few values per feed."""

    feeds: DataFrame
    checked: DataFrame
    valid: DataFrame
    findings: DataFrame
    gate: DataFrame

    @property
    def passing(self) -> DataFrame:
        """Feeds of the shops that pass in their run; with two feeds of one shop, a fail wins."""
        keys = ["run_id", "shop_key"]
        passed = self.gate.groupBy(*keys).agg(F.bool_and("passed").alias("all_passed")).where("all_passed")
        return self.gate.join(passed.select(*keys), keys, "left_semi")

    @property
    def passing_elements(self) -> DataFrame:
        """Every element of the passing feeds, whose bodies are read a second time for this."""
        keys = bounded_broadcast(stage(self.passing.select("path", "shop_key").distinct()))
        return fd.feed_read(self.feeds.join(keys.select("path"), "path", "left_semi")).join(keys, "path")


def checked_records(valid: DataFrame) -> DataFrame:
    """The two records checked per feed: the header, then the sampled offer."""
    head = valid.select("path", "run_id", "shop", "name", F.lit(0).alias("pos"), F.col("header").alias("record"),
                        F.lit(0).alias("check_order"))
    sample = valid.select("path", "run_id", "shop", "name", F.col("sample_pos").cast("int").alias("pos"),
                          F.col("sample").alias("record"), F.lit(1).alias("check_order"))
    return head.unionByName(sample)


def feed_load_plan(feeds: DataFrame, seed: int = DEFAULT_SAMPLE_SEED) -> FeedLoad:
    """The checks of a feed load. Every body is parsed once for them; its header and sampled offer are staged."""
    checked = stage(fd.with_checks(fd.parse_feeds(feeds), seed).drop("elements"))
    valid = checked.where(F.col("reason").isNull()).withColumn("shop_key", F.lower("name"))
    records = checked_records(valid)
    found = q.first_error_cut(
        q.findings(q.record_entries(records, ["path", "run_id", "shop", "name", "pos", "check_order"])),
        ["path", "pos"],
    )
    per_feed = found.groupBy("path").agg(
        F.count_if((F.col("severity") == q.ERROR) & (F.col("check_order") == 0)).alias("header_errors"),
        F.count_if((F.col("severity") == q.ERROR) & (F.col("check_order") == 1)).alias("sample_errors"),
        F.count_if(F.col("severity") == q.WARNING).cast("int").alias("warnings"),
        F.count_if(F.col("severity") == q.ERROR).cast("int").alias("errors"),
    )
    z = F.lit(0)
    gate = valid.join(per_feed, "path", "left").select(
        "path", "run_id", "shop", "shop_key", "name", "logo", "last_update", "n_elements",
        (F.coalesce("header_errors", z) == 0).alias("header_ok"),
        (F.coalesce("sample_errors", z) == 0).alias("sample_ok"),
        F.coalesce("warnings", z).alias("warnings"),
        F.coalesce("errors", z).alias("errors"),
    ).withColumn("passed", F.col("header_ok") & F.col("sample_ok"))
    return FeedLoad(feeds, checked, valid, found, gate)


def feed_load_result(load: FeedLoad) -> DataFrame:
    """Per run and lower-cased header name: verdict, offers loaded, warnings and errors."""
    return verdicts(load.gate.withColumn("n_offers", F.col("n_elements") - 1))


def verdicts(gate: DataFrame) -> DataFrame:
    """Feeds of one shop and run taken together: all must pass, or none of their offers count."""
    return gate.groupBy("run_id", F.col("shop_key").alias("shop")).agg(
        F.bool_and("passed").alias("status"),
        F.when(F.bool_and("passed"), F.sum("n_offers")).otherwise(0).cast("bigint").alias("offers"),
        F.sum("warnings").cast("int").alias("warnings"),
        F.sum("errors").cast("int").alias("errors"),
    )


def run_statuses(load: FeedLoad) -> DataFrame:
    """Per run: map from lower-cased shop name to its verdict, fail winning between equal names."""
    per_name = load.gate.groupBy("run_id", "shop_key").agg(F.bool_and("passed").alias("passed"))
    return per_name.groupBy("run_id").agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("shop_key", "passed")))).alias("statuses")
    )


def offer_rows(load: FeedLoad) -> DataFrame:
    """Every offer element of the passing feeds, with the snapshot key of its run and shop."""
    return load.passing_elements.where("pos >= 1").select("run_id", F.col("shop_key").alias("shop"), "pos", "record").select(
        "run_id", "shop", "pos",
        fd.record_text(fd.record_map(F.col("record")), "linkProducto").alias("url"),
        "record", snapshot_key().alias("snapshot_id"),
    )


def snapshot_rows(passing: DataFrame, loaded_at: str) -> DataFrame:
    return passing.select(
        "run_id", F.col("shop_key").alias("shop"), "name", "logo",
        F.try_to_timestamp(F.col("last_update"), F.lit(TIME_FORMAT)).alias("crawled_at"),
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
    ).withColumn("snapshot_id", snapshot_key()).dropDuplicates(["run_id", "shop"])


def issue_rows(found: DataFrame, loaded_at: str) -> DataFrame:
    return q.issue_sequence(found).select(
        "run_id", F.col("name").alias("shop"), "seq", "pos", "field",
        q.message(F.col("field"), F.col("severity"), F.col("kind")).alias("message"),
        "severity", F.lit(loaded_at).cast("timestamp").alias("logged_at"),
        F.lit(q.PROCESSING_STATE).alias("state"),
    )


def run_starts(feeds: DataFrame, manifests: DataFrame | None) -> DataFrame:
    """The runs of a load, from file metadata: start time from the manifests, else the first file time."""
    first_file = feeds.groupBy("run_id").agg(F.min("written_at").alias("first_written"))
    runs = first_file
    if manifests is not None:
        listed = manifests.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
        runs = runs.join(listed, "run_id", "left")
    else:
        runs = runs.withColumn("started_at", F.lit(None).cast("timestamp"))
    return runs.select("run_id", F.coalesce("started_at", "first_written").alias("started_at"))


def run_rows(feeds: DataFrame, manifests: DataFrame | None, load: FeedLoad) -> DataFrame:
    """Run records of the load with the verdicts of their shops."""
    return run_starts(feeds, manifests).join(run_statuses(load), "run_id", "left").select(
        "run_id", "started_at", F.coalesce("statuses", F.create_map().cast("map<string,boolean>")).alias("statuses"),
    )


def load_tables(feeds: DataFrame, manifests: DataFrame | None, seed: int, loaded_at: str) -> tuple[LoadTables, FeedLoad]:
    """The tables a feed load publishes."""
    load = feed_load_plan(feeds, seed)
    bad = load.checked.where(F.col("reason").isNotNull()).select("run_id", "shop", "path", "reason")
    if manifests is not None:
        loaded = feeds.select("run_id").distinct()
        bad = bad.unionByName(fd.missing_feeds(feeds, manifests).join(loaded, "run_id", "left_semi"))
    quarantine = bad.withColumn("logged_at", F.lit(loaded_at).cast("timestamp"))
    out = LoadTables(
        runs=run_rows(feeds, manifests, load),
        shop_snapshots=snapshot_rows(load.passing, loaded_at),
        offers=offer_rows(load),
        issues=issue_rows(load.findings, loaded_at),
        quarantine=quarantine,
    )
    return out, load


def default_loaded_at(feeds: DataFrame) -> str:
    """Load time used when none is given: the last file time in the input, so results repeat."""
    value = feeds.agg(F.max("written_at")).first()[0]
    return str(value) if value is not None else "1970-01-01 00:00:00"


# ---------------------------------------------------------------------------------------------
# Query functions: (spark, base) -> DataFrame
# ---------------------------------------------------------------------------------------------

def _feeds(spark: SparkSession, base: str) -> DataFrame:
    return tables.read_feeds(spark, base)


def feed_load(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED,
              loaded_at: str | None = None, targets: list[str] | None = None) -> DataFrame:
    """Validate and publish every staged feed; return the verdict per run and shop."""
    return feed_load_result(_load(spark, base, seed, loaded_at, targets or default_targets(spark, base, "feed_load"))[1])


def _load(spark: SparkSession, base: str, seed: int, loaded_at: str | None, targets: list[str]) -> tuple[LoadTables, FeedLoad]:
    """Record the runs in every target, then read, judge and publish their feeds."""
    feeds, manifests = _feeds(spark, base), tables.read_manifests(spark, base)
    load_id = open_load(run_starts(feeds.drop("body"), manifests), targets)
    load, plan = load_tables(feeds, manifests, seed, loaded_at or default_loaded_at(feeds.select("written_at")))
    publish(load, targets, load_id)
    return load, plan


def multi_target_publish(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED,
                         loaded_at: str | None = None, targets: list[str] | None = None) -> DataFrame:
    """Publish the feed load to every target and report the rows each table holds there."""
    targets = targets or default_targets(spark, base, "multi_target_publish")
    load, _ = _load(spark, base, seed, loaded_at, targets)
    return table_counts(spark, targets, load)


def _published(table: str):
    def query(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED,
              loaded_at: str | None = None, targets: list[str] | None = None) -> DataFrame:
        targets = targets or default_targets(spark, base, "feed_load")
        load, _ = _load(spark, base, seed, loaded_at, targets)
        return published(spark, targets[0], table, load.runs.select("run_id"), load.get(table).schema)

    return query


def snapshot_write(spark: SparkSession, base: str, **kw) -> DataFrame:
    out = _published("shop_snapshots")(spark, base, **kw)
    return out.select("run_id", "shop", "name", "logo", "crawled_at", "loaded_at", "snapshot_id")


def offer_append(spark: SparkSession, base: str, **kw) -> DataFrame:
    out = _published("offers")(spark, base, **kw)
    return out.select("run_id", "shop", "pos", "url", "snapshot_id")


def issue_log(spark: SparkSession, base: str, **kw) -> DataFrame:
    out = _published("issues")(spark, base, **kw)
    return out.select("run_id", "shop", "seq", "pos", "field", "message", "severity", "logged_at", "state")


def run_status_update(spark: SparkSession, base: str, **kw) -> DataFrame:
    out = _published("runs")(spark, base, **kw)
    return out.where(F.size("statuses") > 0).select("run_id", "statuses")


def run_open(spark: SparkSession, base: str) -> DataFrame:
    """Record every listed run with its earliest start and empty statuses, and read the records back."""
    runs = tables.read_manifests(spark, base).groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    targets = default_targets(spark, base, "run_open", 1)
    open_load(runs, targets)
    return published(spark, targets[0], "runs", runs)


def run_status_map(spark: SparkSession, base: str) -> DataFrame:
    s = run_statuses(feed_load_plan(_feeds(spark, base)))
    values = F.map_values("statuses")
    return s.select(
        "run_id", "statuses",
        F.size(F.filter(values, lambda v: v)).cast("int").alias("n_pass"),
        F.size(F.filter(values, lambda v: ~v)).cast("int").alias("n_fail"),
    )


def shop_gate(spark: SparkSession, base: str) -> DataFrame:
    g = feed_load_plan(_feeds(spark, base)).gate
    return g.select("path", "run_id", "shop", "header_ok", "sample_ok", "passed")


def gate_semi_join(spark: SparkSession, base: str) -> DataFrame:
    """Offers of shops that pass; the offers held back are counted in a table beside them."""
    plan = feed_load_plan(_feeds(spark, base))
    set_aside(held_back_offers(plan), plan.checked, base, "gate_semi_join")
    return offer_rows(plan).select("run_id", "shop", "pos", "url")


def held_back_offers(plan: FeedLoad) -> DataFrame:
    """Offers held back per run and shop because a feed of the shop failed the gate."""
    return plan.gate.groupBy("run_id", F.col("shop_key").alias("shop")).agg(
        F.bool_and("passed").alias("passed"), F.sum(F.col("n_elements") - 1).cast("bigint").alias("held_back")
    ).where("not passed").drop("passed")


def lineage_keys(spark: SparkSession, base: str) -> DataFrame:
    plan = feed_load_plan(_feeds(spark, base))
    return offer_rows(plan).select("run_id", "shop", "pos", "snapshot_id")


def sample_one(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    checked = fd.with_checks(fd.parse_feeds(_feeds(spark, base)), seed)
    return checked.where(F.col("sample_pos").isNotNull()).select(
        "path", "run_id", F.col("sample_pos").cast("int").alias("pos"), F.col("sample").alias("record")
    )


def feed_read(spark: SparkSession, base: str) -> DataFrame:
    """Elements of every readable feed; unreadable feeds go to a table of their own with the reason."""
    feeds = _feeds(spark, base)
    unreadable = fd.with_checks(fd.parse_feeds(feeds), DEFAULT_SAMPLE_SEED).where("elements is null")
    set_aside(unreadable.select("path", "run_id", "shop", "reason"), feeds, base, "feed_read")
    return fd.feed_read(feeds)


def feed_split(spark: SparkSession, base: str) -> DataFrame:
    return fd.feed_split(_feeds(spark, base))


def feed_quarantine(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Feeds set aside, written to the quarantine of their run and read back from it."""
    feeds, manifests = _feeds(spark, base), tables.read_manifests(spark, base)
    runs = feeds.select("run_id").union(manifests.select("run_id"))
    return set_aside(fd.feed_quarantine(feeds, manifests, seed), runs, base, "feed_quarantine")


def _all_entries(spark: SparkSession, base: str) -> DataFrame:
    records = fd.feed_read(_feeds(spark, base))
    return q.record_entries(records, ["path", "pos"])


def required_nulls(spark: SparkSession, base: str) -> DataFrame:
    f = q.findings(_all_entries(spark, base))
    return f.where(F.col("severity") == q.ERROR).select("path", "pos", "key_pos", "field")


def empty_warnings(spark: SparkSession, base: str) -> DataFrame:
    f = q.findings(_all_entries(spark, base))
    return f.where(F.col("severity") == q.WARNING).select("path", "pos", "key_pos", "field", "kind")


def first_error_cut(spark: SparkSession, base: str) -> DataFrame:
    f = q.first_error_cut(q.findings(_all_entries(spark, base)), ["path", "pos"])
    return f.select("path", "pos", "key_pos", "field", "severity")


def run_timestamps(spark: SparkSession, base: str, loaded_at: str | None = None) -> DataFrame:
    feeds = _feeds(spark, base)
    stamp = loaded_at or default_loaded_at(feeds.select("written_at"))
    split = fd.feed_split(feeds)
    crawled = F.try_to_timestamp(F.col("last_update"), F.lit(TIME_FORMAT))
    exact = F.date_format(crawled, TIME_FORMAT) == F.col("last_update")
    crawled = F.when(exact, crawled)
    return split.select(
        "path", "last_update", crawled.alias("crawled_at"),
        F.date_format(crawled, TIME_FORMAT).alias("crawled_text"),
        F.lit(stamp).cast("timestamp").alias("loaded_at"),
    )


def catalog_union(spark: SparkSession, base: str) -> DataFrame:
    offers = fd.offer_records(_feeds(spark, base))
    m = fd.record_map(F.col("record"))
    return offers.select(
        "path", "pos", "shop",
        F.coalesce(F.size(m), F.lit(0)).cast("int").alias("n_keys"),
        F.coalesce(F.array_contains(F.map_keys(m), F.lit("colores")), F.lit(False)).alias("has_colors"),
    ).withColumn("n_keys", F.when(F.col("n_keys") < 0, F.lit(0)).otherwise(F.col("n_keys")))


def feed_shape_profile(spark: SparkSession, base: str) -> DataFrame:
    offers = fd.offer_records(_feeds(spark, base)).where(F.col("record").isNotNull())
    entries = q.record_entries(offers, ["shop", "path", "pos"]).where(F.col("key_pos") > 0)
    kind = q.value_kind(F.col("value"))
    text = F.to_json(F.col("value"))
    empty = text.isin('""', "[]", "{}")
    return entries.groupBy("shop", F.col("field").alias("key"), kind.alias("kind")).agg(
        F.count("*").alias("records"), F.count_if(empty).alias("empties")
    )


def conformed_offers(feeds: DataFrame) -> DataFrame:
    """Offer elements brought into one typed schema, with typed prices beside the price texts."""
    offers = fd.offer_records(feeds).where(F.col("record").isNotNull())
    # Numbers are read as text first, so they keep their digits (12345678.90 stays so).
    v = F.try_parse_json(js.quoted_numbers(F.col("record")))
    quantity = F.try_variant_get(F.try_parse_json(F.col("record")), "$.cantidad", "int")

    def txt(key: str) -> F.Column:
        return F.try_variant_get(v, f"$.{key}", "string")

    cats_kind = F.schema_of_variant(F.try_variant_get(v, "$.categorias", "variant"))
    categories = F.when(cats_kind == "STRING", F.array(txt("categorias"))).otherwise(
        F.try_variant_get(v, "$.categorias", "array<string>")
    )
    spec_obj = F.try_variant_get(v, "$.specs", "map<string,variant>")
    spec_list = F.try_variant_get(v, "$.specs", "array<map<string,variant>>")
    spec_count = F.coalesce(
        F.size(spec_obj).cast("int"),
        F.aggregate(spec_list, F.lit(0), lambda acc, m: acc + F.coalesce(F.size(m), F.lit(0))),
    )
    list_text, sale_text = txt("precioOriginal"), txt("precioRebajado")
    list_price, sale_price = typed_prices(list_text, sale_text)
    return offers.select(
        "path", "pos", "run_id", F.col("shop").alias("feed_shop"),
        txt("linkProducto").alias("url"), txt("titulo").alias("title"), txt("shortDesc").alias("description"),
        list_text.alias("list_price_text"), sale_text.alias("sale_price_text"),
        list_price.alias("list_price"),
        sale_price.alias("sale_price"),
        txt("divisa").alias("currency"), txt("tipo").alias("product_type"),
        txt("marca").alias("brand_key"), txt("modelo").alias("model_key"),
        F.try_variant_get(v, "$.agotado", "boolean").alias("sold_out"),
        quantity.alias("quantity"),
        categories.alias("categories"),
        spec_count.alias("spec_count"),
        txt("imagen").alias("image"),
        F.try_variant_get(v, "$.fotos", "array<string>").alias("photos"),
    )


def feed_conform(spark: SparkSession, base: str) -> DataFrame:
    return conformed_offers(_feeds(spark, base)).select(
        "path", "pos", "url", "title", "description", "list_price_text", "sale_price_text", "list_price",
        "sale_price", "currency", "product_type", "brand_key", "model_key", "sold_out", "quantity",
        "categories", "spec_count",
    )


def _titles(spark: SparkSession, base: str) -> DataFrame:
    offers = fd.offer_records(_feeds(spark, base)).where(F.col("record").isNotNull())
    return offers.select("path", "pos", fd.record_text(fd.record_map(F.col("record")), "titulo").alias("titulo"),
                         "record")


def remove_words(spark: SparkSession, base: str, stop_words: tuple[str, ...] = tx.BASE_STOP_WORDS) -> DataFrame:
    t = _titles(spark, base)
    return t.select("path", "pos", tx.remove_words(F.col("titulo"), F.array(*[F.lit(w) for w in stop_words])).alias("result"))


def flatten_key(spark: SparkSession, base: str) -> DataFrame:
    t = _titles(spark, base)
    return t.select("path", "pos", tx.flatten_key(F.col("titulo")).alias("key"))


def url_segment(spark: SparkSession, base: str) -> DataFrame:
    offers = fd.offer_records(_feeds(spark, base)).where(F.col("record").isNotNull())
    m = fd.record_map(F.col("record"))
    link, image = fd.record_text(m, "linkProducto"), fd.record_text(m, "imagen")
    return offers.select(
        "path", "pos",
        tx.url_segment(link, 1).alias("seg_1"), tx.url_segment(link, 2).alias("seg_2"),
        tx.url_segment(link, 3).alias("seg_3"), tx.segment_after(image, "catalog").alias("after_catalog"),
    )


def image_resize_url(spark: SparkSession, base: str) -> DataFrame:
    offers = conformed_offers(_feeds(spark, base))
    photos = F.concat(F.array(F.col("image")), F.coalesce(F.col("photos"), F.array().cast("array<string>")))
    return offers.select("path", "pos", F.posexplode(photos).alias("pos_in", "url")).select(
        "path", "pos", F.col("pos_in").cast("int"), "url", tx.image_resize_url(F.col("url")).alias("resized")
    )
