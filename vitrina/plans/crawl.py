"""Catalogue runs over captured pages: frontier, extraction, per-shop gate and publishing.

:class:`Crawl` plans one or many capture runs. The query functions at the end of
this module take ``(spark, base)``, read the input tables under ``base`` and return one result
each; :func:`catalog_run` also publishes the four tables to every target.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import jsonfmt as js
from vitrina.functions import text as tx
from vitrina.functions.urls import canonical_url
from vitrina.operators import frontier as fr
from vitrina.operators import offers as of
from vitrina.operators import quality as q
from vitrina.operators.joins import bounded_broadcast
from vitrina.operators.page_store import PageStore
from vitrina.operators.profiles import FEED_KEY_ORDER, SHOPS
from vitrina.operators.publish import LoadTables, publish, published, read_rejects, write_rejects
from vitrina.session import input_tag, job_dir, stage
from vitrina.sources import tables
from vitrina.sources.captures import capture_latest as _capture_latest
from vitrina.sources.captures import capture_scan as _capture_scan
from vitrina.sources.seeds import page_fanout as _page_fanout
from vitrina.sources.seeds import seed_catalog as _seed_catalog

DEFAULT_SAMPLE_SEED = 0

# Columns of a published offer as catalog_run returns them.
PUBLISHED_OFFER_SCHEMA = (
    "run_id string, shop string, url string, title string, list_price_text string, sale_price_text string, "
    "currency string, product_type string, brand_key string, model_key string, sold_out boolean, "
    "quantity int, snapshot_id string"
)


class Crawl:
    """The crawl of every capture run in ``captures``, step by step.

    A step is planned when it is first asked for, so a job that needs ids only extracts no fields.
    Evaluated offers are always checkpointed; ``materialize`` is kept for callers and changes nothing.
    """

    def __init__(self, captures: DataFrame, seeds: DataFrame, materialize: bool = False) -> None:
        self.captures, self.seeds, self.materialize = captures, seeds, materialize

    @cached_property
    def store(self) -> PageStore:
        return PageStore(fr.captured_pages(self.captures, self.seeds))

    @cached_property
    def pages(self) -> DataFrame:
        """The page each run uses per URL, without fields."""
        return stage(fr.run_pages(self.captures, self.seeds))

    @cached_property
    def listings(self) -> DataFrame:
        """Seed and listing pages with their fields."""
        return self.store.with_fields(self.pages.where(F.col("role").isin("seed", "listing")))

    @cached_property
    def cards(self) -> DataFrame:
        return fr.request_dedup(fr.listing_entries(self.listings))

    @cached_property
    def visits(self) -> DataFrame:
        """Each first card with the id of its product page."""
        return fr.card_detail_join(self.cards, self.pages)

    @cached_property
    def detail(self) -> DataFrame:
        """Each first card with the fields of its product page."""
        return self.store.with_fields(self.visits)

    @cached_property
    def evaluated(self) -> DataFrame:
        return stage(of.evaluate_offers(self.detail))

    @cached_property
    def headers(self) -> DataFrame:
        return of.shop_headers(self.listings)

    @property
    def offers(self) -> DataFrame:
        return of.accepted(self.evaluated)

    @property
    def rejects(self) -> DataFrame:
        return of.rejected(self.evaluated)


def load_crawl(spark: SparkSession, base: str, materialize: bool = False, shops: tuple[str, ...] = ()) -> Crawl:
    """The crawl over the tables under ``base``. With ``shops``, only their pages are read and parsed."""
    captures, seeds = tables.read_captures(spark, base), tables.read_seeds(spark, base)
    if shops:
        captures, seeds = (table.where(F.col("shop").isin(*shops)) for table in (captures, seeds))
    return Crawl(captures, seeds, materialize)


# ---------------------------------------------------------------------------------------------
# Feed records of a crawl
# ---------------------------------------------------------------------------------------------

def feed_positions(offers: DataFrame) -> DataFrame:
    """Number each shop's offers 1..n in crawl order (seed, listing page, card position).

    Offsets come from a per-listing-page count, which is small (at most 99 pages per seed); the
    rank inside a page is a window over that page's cards only. No shop's offers meet in one task.
    """
    page_keys = ["run_id", "shop", "seed_pos", "page_no"]
    per_page = offers.groupBy(*page_keys).agg(F.count("*").alias("n"))
    w = Window.partitionBy("run_id", "shop").orderBy("seed_pos", "page_no").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_page.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    in_page = Window.partitionBy(*page_keys).orderBy("card_pos")
    ranked = offers.withColumn("rank", F.row_number().over(in_page))
    return ranked.join(offsets, page_keys, "inner").withColumn(
        "pos", (F.col("offset") + F.col("rank")).cast("int")
    ).drop("offset", "rank")


def _specs_json(shop: F.Column) -> F.Column:
    flags = F.array(F.lit("cazoleta"), F.lit("incluyeBase"), F.lit("incluyeManguera"))
    zulo = F.concat(
        F.lit("{"),
        F.array_join(
            F.transform(
                F.col("specs"),
                lambda e: F.concat(
                    js.json_string(e["key"]), F.lit(":"),
                    F.when(F.array_contains(flags, e["key"]), e["value"]).otherwise(js.json_string(e["value"])),
                ),
            ),
            ",",
        ),
        F.lit("}"),
    )
    # Built as text, since a feature may have no name and a map key can't be null.
    entries = F.transform(
        F.col("specs"),
        lambda e: F.concat(F.lit("{"), js.json_string(F.coalesce(e["key"], F.lit("null"))), F.lit(":"), js.json_string(e["value"]), F.lit("}")),
    )
    bengala = F.coalesce(F.concat(F.lit("["), F.array_join(entries, ","), F.lit("]")), F.lit("null"))
    return F.when(shop == "zulo", zulo).when(shop == "bengala", bengala).otherwise(F.lit("[{}]"))


def record_values() -> dict[str, F.Column]:
    """The JSON text of every feed record key."""
    return {
        "linkProducto": js.json_string(F.col("url")),
        "titulo": js.json_string(F.col("title")),
        "shortDesc": js.json_string(F.col("description")),
        "precioOriginal": js.json_string(F.col("list_price_text")),
        "precioRebajado": js.json_string(F.col("sale_price_text")),
        "divisa": js.json_string(F.col("currency")),
        "imagen": js.json_string(F.col("image")),
        "tipo": js.json_string(F.col("product_type")),
        "fotos": js.json_array(F.col("photos")),
        "colores": js.json_array(F.col("colors")),
        "marca": js.json_string(F.col("brand_key")),
        "modelo": js.json_string(F.col("model_key")),
        "agotado": js.json_scalar(F.col("sold_out")),
        "cantidad": js.json_scalar(F.col("quantity")),
        "categorias": js.json_array(F.col("categories")),
        "etiquetas": js.json_array(F.col("tags")),
        "specs": _specs_json(F.col("shop")),
    }


def key_order(shop: str) -> list[str]:
    return ["linkProducto", *FEED_KEY_ORDER[shop].split()]


def offer_record(shop: F.Column) -> tuple[F.Column, F.Column]:
    """Each offer as its shop's feed record: JSON text and the key order."""
    values = record_values()
    record = None
    order = None
    for s in SHOPS:
        keys = key_order(s)
        obj = js.json_object([(k, values[k]) for k in keys])
        record = F.when(shop == s, obj) if record is None else record.when(shop == s, obj)
        order = F.when(shop == s, F.lit(",".join(keys))) if order is None else order.when(shop == s, F.lit(",".join(keys)))
    return record, order


HEADER_KEYS = ("name", "logo", "lastUpdate")


def header_record(headers: DataFrame) -> DataFrame:
    rec = js.json_object([
        ("name", js.json_string(F.col("name"))),
        ("logo", js.json_string(F.col("logo"))),
        ("lastUpdate", js.json_string(F.col("last_update"))),
    ])
    return headers.select("run_id", "shop", F.lit(0).alias("pos"), F.lit(",".join(HEADER_KEYS)).alias("key_order"), rec.alias("record"))


def feed_records(c: Crawl) -> DataFrame:
    """Every shop's feed of every run: the header at position 0, then its offers in crawl order."""
    positioned = feed_positions(c.offers)
    record, order = offer_record(F.col("shop"))
    offers = positioned.select("run_id", "shop", "pos", order.alias("key_order"), record.alias("record"))
    heads = header_record(c.headers)
    return heads.unionByName(offers.join(c.headers.select("run_id", "shop"), ["run_id", "shop"], "left_semi"))


# ---------------------------------------------------------------------------------------------
# Gate and publishing
# ---------------------------------------------------------------------------------------------

def sample_hash(seed: int) -> F.Column:
    return F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("run_id"), F.col("pos").cast("string")))


def crawl_gate(records: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Per run and shop: header and sampled offer checked for null fields; also the kept findings."""
    offers = records.where(F.col("pos") >= 1)
    sample = offers.groupBy("run_id", "shop").agg(
        F.min_by(F.struct("pos", "record"), sample_hash(seed)).alias("s")
    ).select("run_id", "shop", "s.pos", "s.record", F.lit(1).alias("check_order"))
    heads = records.where(F.col("pos") == 0).select("run_id", "shop", "pos", "record", F.lit(0).alias("check_order"))
    # Two records per run and shop; staged because the gate, the issues and the run statuses
    # all read them.
    checked = stage(heads.unionByName(sample).withColumn("path", F.concat_ws("/", "run_id", "shop")))
    found = q.first_error_cut(
        q.findings(q.record_entries(checked, ["path", "run_id", "shop", "pos", "check_order"])),
        ["path", "pos"],
    )
    errs = found.where(F.col("severity") == q.ERROR).groupBy("run_id", "shop").agg(
        F.bool_or(F.col("check_order") == 0).alias("header_error"),
        F.bool_or(F.col("check_order") == 1).alias("sample_error"),
    )
    has_sample = checked.where(F.col("check_order") == 1).select("run_id", "shop", F.lit(True).alias("has_sample"))
    gate = (
        checked.where(F.col("check_order") == 0).select("run_id", "shop")
        .join(has_sample, ["run_id", "shop"], "left")
        .join(errs, ["run_id", "shop"], "left")
        .select(
            "run_id", "shop",
            (F.coalesce("has_sample", F.lit(False)) & ~F.coalesce("header_error", F.lit(False))
             & ~F.coalesce("sample_error", F.lit(False))).alias("passed"),
        )
    )
    return gate, found


def snapshot_key() -> F.Column:
    """Snapshot id of a run and shop: stable across retries, distinct between pairs."""
    return F.md5(F.concat_ws(":", F.col("run_id"), F.col("shop")))


def catalog_tables(c: Crawl, seed: int, loaded_at: str) -> tuple[LoadTables, DataFrame]:
    """The four tables (and the page quarantine) of a crawl, plus the published offers."""
    records = feed_records(c)
    gate, found = crawl_gate(records, seed)
    stamp = F.lit(loaded_at).cast("timestamp")
    passed = gate.where("passed").select("run_id", "shop")
    offers = c.offers.join(passed, ["run_id", "shop"], "left_semi").withColumn("snapshot_id", snapshot_key())
    result = offers.select(*of.OFFER_COLUMNS, "snapshot_id")
    names = c.headers.select("run_id", "shop", "name")
    statuses = (
        gate.join(names, ["run_id", "shop"])
        .groupBy("run_id")
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct(F.lower("name"), F.col("passed"))))).alias("statuses"))
    )
    started = c.pages.groupBy("run_id").agg(F.min("fetched_at").alias("started_at"))
    runs = started.join(statuses, "run_id", "left").select(
        "run_id", "started_at", F.coalesce("statuses", F.create_map().cast("map<string,boolean>")).alias("statuses")
    )
    snapshots = c.headers.join(passed, ["run_id", "shop"], "left_semi").select(
        "run_id", "shop", "name", "logo",
        F.try_to_timestamp(F.col("last_update"), F.lit("yyyy-MM-dd HH:mm:ss")).alias("crawled_at"),
        stamp.alias("loaded_at"), snapshot_key().alias("snapshot_id"),
    )
    issues = q.issue_sequence(found).join(names, ["run_id", "shop"]).select(
        "run_id", F.col("name").alias("shop"), "seq", "pos", "field",
        q.message(F.col("field"), F.col("severity"), F.col("kind")).alias("message"),
        "severity", stamp.alias("logged_at"), F.lit(q.PROCESSING_STATE).alias("state"),
    )
    quarantine = c.rejects.select(
        "run_id", "shop", "url", "capture_id", F.col("reject_reason").alias("reason"), stamp.alias("logged_at")
    )
    stored = offers.select(*of.OFFER_COLUMNS, "capture_id", "description", "image", "photos", "tags",
                           "categories", "snapshot_id")
    return LoadTables(runs, snapshots, stored, issues, quarantine), result


def default_targets(spark: SparkSession, base: str, job: str, n: int = 2) -> list[str]:
    """``n`` publishing targets under the shared folder, named after the input."""
    return [job_dir(spark, input_tag(base), job, f"target_{i + 1}") for i in range(n)]


def default_loaded_at(captures: DataFrame) -> str:
    """Load time used when none is given: the last fetch in the input, so results repeat."""
    value = captures.agg(F.max("fetched_at")).first()[0]
    return str(value) if value is not None else "1970-01-01 00:00:00"


# ---------------------------------------------------------------------------------------------
# Query functions: (spark, base) -> DataFrame
# ---------------------------------------------------------------------------------------------

def catalog_run(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED,
                loaded_at: str | None = None, targets: list[str] | None = None) -> DataFrame:
    """Extract, gate and publish every capture run; return the published offers as read back."""
    captures = tables.read_captures(spark, base)
    c = Crawl(captures, tables.read_seeds(spark, base), materialize=True)
    stamp = loaded_at or default_loaded_at(captures.select("fetched_at"))
    load, _ = catalog_tables(c, seed, stamp)
    targets = targets or default_targets(spark, base, "catalog_run")
    publish(load, targets)
    out = published(spark, targets[0], "offers", load.runs, load.offers.schema)
    return out.select(*of.OFFER_COLUMNS, "snapshot_id")


def catalog_offers(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """The offers catalog_run publishes, without writing anything."""
    c = load_crawl(spark, base)
    _, result = catalog_tables(c, seed, "1970-01-01 00:00:00")
    return result


def seed_catalog(spark: SparkSession, base: str) -> DataFrame:
    return _seed_catalog(tables.read_seeds(spark, base))


def page_fanout(spark: SparkSession, base: str) -> DataFrame:
    return _page_fanout(tables.read_seeds(spark, base)).select("shop", "seed_pos", "page_no", "url")


def capture_scan(spark: SparkSession, base: str) -> DataFrame:
    return _capture_scan(tables.read_captures(spark, base))


def capture_latest(spark: SparkSession, base: str) -> DataFrame:
    return _capture_latest(tables.read_captures(spark, base))


def status_filter(spark: SparkSession, base: str) -> DataFrame:
    return fr.status_filter(tables.read_captures(spark, base), tables.read_seeds(spark, base))


def robots_filter(spark: SparkSession, base: str) -> DataFrame:
    fanout = _page_fanout(tables.read_seeds(spark, base)).select("shop", "seed_pos", "page_no", "url")
    return fr.robots_filter(fanout, tables.read_rules(spark, base))


def page_fields(spark: SparkSession, base: str) -> DataFrame:
    """Every status-200 capture with the fields its shop profile extracts, one entry per field."""
    pages = fr.extracted_pages(tables.read_captures(spark, base), tables.read_seeds(spark, base))
    return pages.select(
        "capture_id", "run_id", "shop", "url", "role",
        F.explode_outer(F.map_entries("fields")).alias("f"),
    ).select(
        "capture_id", "run_id", "shop", "url", "role",
        F.col("f.key").alias("field"),
        F.size("f.value").cast("int").alias("n_values"),
        F.try_element_at("f.value", F.lit(1)).alias("first_value"),
    )


def shop_header(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).headers.select("run_id", "shop", "name", "logo", "last_update")


def header_once(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).headers.select("run_id", "shop", "seed_pos")


def type_lookup(spark: SparkSession, base: str) -> DataFrame:
    return fr.type_lookup(load_crawl(spark, base).pages)


def url_resolve(spark: SparkSession, base: str) -> DataFrame:
    return fr.url_resolve(load_crawl(spark, base).listings)


def listing_links(spark: SparkSession, base: str) -> DataFrame:
    return fr.listing_link_rows(load_crawl(spark, base).listings).select(
        "run_id", "shop", "seed_pos", "page_no", "card_pos", "href"
    )


def link_distinct(spark: SparkSession, base: str) -> DataFrame:
    return fr.listing_link_rows(load_crawl(spark, base).listings).select(
        "run_id", F.col("listing_url").alias("url"), "href"
    )


def listing_cards(spark: SparkSession, base: str) -> DataFrame:
    rows = fr.listing_card_rows(load_crawl(spark, base).listings)
    tgs = F.col("shop") == "tgs"
    return rows.select(
        "run_id", "shop", "seed_pos", "page_no", F.col("card_pos").cast("int"), "href",
        F.when(tgs, F.col("card_title")).alias("title"),
        F.when(tgs, F.col("card_currency")).alias("currency"),
        F.when(tgs, F.col("card_price1")).alias("list_price_text"),
        F.when(tgs, F.col("card_price2")).alias("sale_price_text"),
    )


def request_dedup(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).cards.select(
        "run_id", "canonical_url", "href", "shop", "seed_pos", "page_no", F.col("card_pos").cast("int"), "product_type"
    )


def frontier_pages(spark: SparkSession, base: str) -> DataFrame:
    c = load_crawl(spark, base)
    return fr.frontier_pages(c.pages, tables.read_seeds(spark, base), c.cards)


def redirect_resolve(spark: SparkSession, base: str) -> DataFrame:
    c = load_crawl(spark, base)
    return fr.redirect_resolve(c.captures.drop("html"), c.seeds, c.pages, c.listings)


def card_detail_join(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).visits.select(
        "run_id", F.col("href").alias("url"), "shop", "seed_pos", "page_no", F.col("card_pos").cast("int"),
        "product_type", "capture_id",
    )


def _shop_offers(shop: str):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return load_crawl(spark, base, shops=(shop,)).offers.select(*of.OFFER_COLUMNS)

    query.__name__ = f"offers_{shop}"
    query.__doc__ = f"Accepted {shop} offers of every capture run."
    return query


offers_bakkali = _shop_offers("bakkali")
offers_bengala = _shop_offers("bengala")
offers_hispa = _shop_offers("hispa")
offers_medusa = _shop_offers("medusa")
offers_tgs = _shop_offers("tgs")
offers_zulo = _shop_offers("zulo")


def page_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected product pages, written to the quarantine of their run and read back from it."""
    c = load_crawl(spark, base)
    rejects = c.rejects.select("run_id", "shop", "url", "capture_id", F.col("reject_reason").alias("reason"))
    return set_aside(rejects, c.pages, base, "page_rejects")


def set_aside(rows: DataFrame, runs: DataFrame, base: str, job: str) -> DataFrame:
    """Write what a job holds back of each of ``runs``, replacing what it held back of them before; read it back."""
    target = job_dir(rows.sparkSession, input_tag(base), job)
    write_rejects(rows, runs, target)
    return read_rejects(rows.sparkSession, target, rows.schema).join(runs.select("run_id").distinct(), "run_id", "left_semi")


def price_pair(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "on_sale", "list_price_text", "sale_price_text")


def typed_prices(list_text: F.Column, sale_text: F.Column) -> tuple[F.Column, F.Column]:
    """Decimal list and sale prices from the price texts.

    A list text of ``0,00`` with a sale text means the shop put its only price in the sale field:
    the list price takes that value and the sale price is null.
    """
    list_amount, sale_amount = tx.parse_amount(list_text), tx.parse_amount(sale_text)
    zero_list = (list_text == "0,00") & sale_text.isNotNull()
    return (
        F.when(zero_list, sale_amount).otherwise(list_amount),
        F.when(zero_list, F.lit(None).cast("decimal(12,2)")).otherwise(sale_amount),
    )


def offer_prices(spark: SparkSession, base: str) -> DataFrame:
    """Every crawled offer's price texts with typed decimal list and sale prices and the price a
    buyer pays (the sale price when there is one), so crawled offers compare with fed ones."""
    offers = load_crawl(spark, base).offers
    list_price, sale_price = typed_prices(F.col("list_price_text"), F.col("sale_price_text"))
    return offers.select(
        "run_id", "shop", "url", "list_price_text", "sale_price_text", "currency",
        list_price.alias("list_price"), sale_price.alias("sale_price"),
    ).withColumn("price", F.coalesce("sale_price", "list_price"))


def currency_symbol(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "currency")


def sold_out_flag(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "shop", "sold_out")


def stock_quantity(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "shop", "quantity")


def brand_key(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "brand_text", "brand_key")


def model_key(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "model_key")


def short_description(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "description")


def photo_gallery(spark: SparkSession, base: str) -> DataFrame:
    offers = load_crawl(spark, base).offers
    return offers.select(
        "run_id", "url", "image", F.posexplode_outer("photos").alias("p", "photo")
    ).select("run_id", "url", F.coalesce(F.col("p") + 1, F.lit(0)).cast("int").alias("pos"), "image", "photo")


def tags_categories(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select("run_id", "url", "categories", "tags")


def field_defaults(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base).offers.select(
        "run_id", "url", F.col("colors").isNotNull().alias("has_colors"),
        F.coalesce(F.size("specs"), F.lit(0)).cast("int").alias("n_specs"), "quantity",
    )


def _bengala_pages(spark: SparkSession, base: str) -> DataFrame:
    return load_crawl(spark, base, shops=("bengala",)).detail


def hex_colors(spark: SparkSession, base: str) -> DataFrame:
    ev = of.evaluate_offers(_bengala_pages(spark, base))
    return ev.select("run_id", "url", F.posexplode("colors").alias("p", "color")).select(
        "run_id", "url", (F.col("p") + 1).cast("int").alias("pos"), "color"
    )


def spec_features(spark: SparkSession, base: str) -> DataFrame:
    ev = of.evaluate_offers(_bengala_pages(spark, base))
    return ev.select("run_id", "url", F.posexplode("specs").alias("p", "e")).select(
        "run_id", "url", (F.col("p") + 1).cast("int").alias("pos"),
        F.col("e.key").alias("name"), F.col("e.value").alias("value"),
    )


def json_payload(spark: SparkSession, base: str) -> DataFrame:
    detail = _bengala_pages(spark, base)
    raw = F.try_element_at(F.col("fields")["json"], F.lit(1))
    data = F.try_parse_json(raw)

    def get(path: str, t: str) -> F.Column:
        return F.try_variant_get(data, f"$.{path}", t)

    return detail.where(F.coalesce(F.schema_of_variant(data).startswith("OBJECT"), F.lit(False))).select(
        "run_id", F.col("href").alias("url"),
        get("name", "string").alias("name"), get("price", "string").alias("price"),
        js.number_text(raw, "price_amount").alias("price_amount"),
        js.number_text(raw, "price_without_reduction").alias("price_without_reduction"),
        get("reduction", "double").alias("reduction"), get("quantity", "int").alias("quantity"),
        get("description_short", "string").alias("description_short"),
        F.size(get("features", "array<variant>")).cast("int").alias("n_features"),
        F.size(get("images", "array<variant>")).cast("int").alias("n_images"),
    ).withColumn("n_features", F.when(F.col("n_features") >= 0, F.col("n_features"))).withColumn(
        "n_images", F.when(F.col("n_images") >= 0, F.col("n_images"))
    )


def spec_table(spark: SparkSession, base: str) -> DataFrame:
    ev = load_crawl(spark, base, shops=("zulo",)).evaluated
    return ev.select("run_id", "url", F.explode("specs").alias("e")).select(
        "run_id", "url", F.col("e.key").alias("name"), F.col("e.value").alias("value")
    )


def price_text(spark: SparkSession, base: str) -> DataFrame:
    ev = load_crawl(spark, base, shops=("bakkali", "hispa", "zulo")).evaluated
    return ev.select("run_id", "url", F.col("raw_price").alias("raw_text"), F.col("price_amount").alias("amount"))


def strip_tags(spark: SparkSession, base: str) -> DataFrame:
    """The text of every captured page without its tags. Only rows whose capture id occurs more than
    once are shuffled to remove copies."""
    captures = tables.read_captures(spark, base).where(F.col("html").isNotNull())
    ids = captures.groupBy("capture_id").count().where("count > 1").select("capture_id")
    ids = bounded_broadcast(stage(ids))
    texts = captures.select("capture_id", tx.strip_tags(F.col("html")).alias("text"))
    return texts.join(ids, "capture_id", "left_anti").union(texts.join(ids, "capture_id", "left_semi").dropDuplicates(["capture_id"]))


def shop_feed_export(spark: SparkSession, base: str) -> DataFrame:
    """Write the feed of every shop and run, replacing what was there, and read the feeds back."""
    records = feed_records(load_crawl(spark, base, materialize=True))
    return _written_feeds(records, job_dir(spark, input_tag(base), "shop_feed_export", "feeds"), ["run_id", "shop"])


def crawl_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per run and shop: seeds and listing pages found, product URLs wanted, found, extracted,
    rejected and missing, and error responses for those URLs."""
    captures = tables.read_captures(spark, base)
    seeds = tables.read_seeds(spark, base)
    c = Crawl(captures, seeds, materialize=True)
    keys = ["run_id", "shop"]
    listing = c.pages.where(F.col("role").isin("seed", "listing")).groupBy(*keys).agg(
        F.count_if(F.col("role") == "seed").cast("int").alias("seed_pages"),
        F.count("*").cast("int").alias("listing_pages"),
    )
    wanted = c.cards.groupBy(*keys).agg(F.count("*").alias("product_urls"))
    found = c.visits.groupBy(*keys).agg(F.count("*").alias("product_pages"))
    ev = c.evaluated.groupBy(*keys).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("offers"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejects"),
    )
    errors = (
        captures.where(F.col("status") >= 400)
        .select("run_id", "shop", "url", "capture_id", "status", "location", "fetched_at").distinct()
        .withColumn("url_key", canonical_url(F.col("url")))
        .join(c.cards.select("run_id", F.col("canonical_url").alias("url_key")), ["run_id", "url_key"], "left_semi")
        .groupBy(*keys).agg(F.count("*").alias("errors"))
    )
    z = F.lit(0).cast("bigint")
    return (
        listing.join(wanted, keys, "left").join(found, keys, "left").join(ev, keys, "left").join(errors, keys, "left")
        .select(
            "run_id", "shop", "seed_pages", "listing_pages",
            F.coalesce("product_urls", z).alias("product_urls"),
            F.coalesce("product_pages", z).alias("product_pages"),
            F.coalesce("offers", z).alias("offers"),
            F.coalesce("rejects", z).alias("rejects"),
            (F.coalesce("product_urls", z) - F.coalesce("product_pages", z)).alias("missing"),
            F.coalesce("errors", z).alias("errors"),
        )
    )


def latest_crawl_run(spark: SparkSession, base: str) -> str | None:
    """The run that captured a seed page last (metadata only, no page parsing)."""
    captures = tables.read_captures(spark, base, with_html=False).where(F.col("status") == 200)
    seeds = tables.read_seeds(spark, base).select(F.col("seed_url").alias("url"))
    runs = captures.join(bounded_broadcast(seeds), "url", "left_semi")
    return runs.agg(F.max_by("run_id", F.struct("fetched_at", "run_id"))).first()[0]


def feed_write(spark: SparkSession, base: str, run_id: str | None = None, target: str | None = None) -> DataFrame:
    """Write every shop's feed of one run as JSON lines per shop, replacing the folder; read it back.

    The folder is this job's own output: a static overwrite clears shops without rows this time.
    """
    run_id = run_id or latest_crawl_run(spark, base)
    target = target or job_dir(spark, input_tag(base), "feed_write", "feeds")
    captures = tables.read_captures(spark, base).where(F.col("run_id") == F.lit(run_id))
    records = feed_records(Crawl(captures, tables.read_seeds(spark, base), materialize=True))
    return _written_feeds(records.drop("run_id"), target, ["shop"])


# Records per feed file; a longer feed is written as several files by several tasks.
FEED_FILE_RECORDS = 50_000


def _written_feeds(records: DataFrame, target: str, parts: list[str]) -> DataFrame:
    """Write feeds under ``target``, one folder per shop, and read them back.

    The whole folder is replaced, so a shop without records this time has no file left.
    """
    part = F.floor(F.col("pos") / FEED_FILE_RECORDS)
    columns = [*parts, "pos", "key_order", "record"]
    (
        records.select(columns)
        .repartition(*parts, part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*parts)
        .json(target)
    )
    schema = ", ".join(["pos int", "key_order string", "record string", *(f"{name} string" for name in parts)])
    return records.sparkSession.read.schema(schema).json(target).select(columns)
