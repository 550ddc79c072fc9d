"""Views over products of several crawls and shops, on hand-made offers with values worked out by hand."""

from __future__ import annotations

import tempfile
from decimal import Decimal

import pytest

from vitrina.operators.publish import read_table
from vitrina.plans import crawl, feeds, products, reports

SCHEMA = (
    "run_id string, shop string, url string, canonical_url string, seen_at timestamp, title string, list_price_text string, "
    "sale_price_text string, currency string, product_type string, brand_key string, model_key string, sold_out boolean, quantity int"
)


def _offers(spark, *rows: dict):
    """Made-up offers; the run's last character is its day."""
    base = {"run_id": "r1", "shop": "zulo", "url": "/a", "currency": "€", "product_type": "cachimba", "sold_out": False}
    rows = [base | row for row in rows]
    names = [column.split()[0] for column in SCHEMA.split(", ")]
    values = [[row.get(name) for name in names] for row in rows]
    for row, value in zip(rows, values, strict=True):
        value[3] = "https://shop.example" + row["url"].split("?")[0]
        value[4] = None
    frame = spark.createDataFrame([tuple(value) for value in values], SCHEMA)
    return frame.selectExpr("* except (seen_at)", "timestamp(concat('2026-01-0', right(run_id, 1))) seen_at")


def test_missing_brands_come_from_the_title(spark):
    offers = _offers(
        spark,
        {"url": "/1", "brand_key": "ALFA", "title": "x"},
        {"url": "/2", "brand_key": "ALFAKHER", "title": "x"},
        {"url": "/3", "title": "Tabaco Al-Fakher menta"},
        {"url": "/4", "brand_key": "cachimba", "title": "Alfa - kher"},
        {"url": "/5", "brand_key": "", "title": "Alfabeto"},
        {"url": "/6", "title": None},
        {"url": "/7", "run_id": "r2", "title": "Alfa"},
        {"url": "/8", "title": "álfa menta"},
    )
    found = {row.url: (row.brand, row.origin) for row in products.filled_brands(offers).collect()}
    assert found == {
        "/1": ("ALFA", "own"), "/2": ("ALFAKHER", "own"), "/3": ("ALFAKHER", "title"), "/4": ("ALFAKHER", "title"),
        "/5": (None, "none"), "/6": (None, "none"), "/7": (None, "none"), "/8": ("ALFA", "title"),
    }


def test_discounts_are_judged_by_earlier_prices(spark):
    offers = _offers(
        spark,
        {"run_id": "r1", "list_price_text": "20,00"},
        {"run_id": "r2", "url": "/a?x=1", "list_price_text": "30,00", "sale_price_text": "20,00"},
        {"run_id": "r3", "list_price_text": "30,00", "sale_price_text": "15,00"},
        {"run_id": "r4", "list_price_text": "0,00", "sale_price_text": "9,00"},
        {"run_id": "r1", "url": "/b", "list_price_text": "5,00", "sale_price_text": "4,00"},
    )
    found = {(row.run_id, row.url[-1]): (row.past_low, row.genuine) for row in products.checked_discounts(offers).collect()}
    assert found == {("r2", "a"): (Decimal(20), False), ("r3", "a"): (Decimal(20), True), ("r1", "b"): (None, None)}


def test_versions_end_where_content_changes(spark):
    titles = {"r1": "a", "r2": "a", "r4": "a", "r5": None, "r6": None, "r7": "a"}
    offers = _offers(spark, *({"run_id": run, "title": title} for run, title in titles.items()))
    rows = sorted(products.versions(offers).collect(), key=lambda row: row.version)
    assert [(row.version, row.title, row.runs, row.first_seen.day, row.last_seen.day) for row in rows] == [(1, "a", 3, 1, 4), (2, None, 2, 5, 6), (3, "a", 1, 7, 7)]


def test_similar_titles_match_across_shops(spark):
    offers = _offers(
        spark,
        {"url": "/1", "title": "Cachimba Ñandú uno dos tres cuatro"},
        {"url": "/2", "shop": "tgs", "title": "CUATRO tres, dos UNO nandu"},
        {"url": "/3", "shop": "tgs", "title": "cuatro tres dos uno"},
        {"url": "/4", "shop": "hispa", "title": "uno dos tres cuatro"},
        {"url": "/5", "shop": "hispa", "title": "uno dos tres"},
        {"url": "/6", "shop": "medusa", "title": "uno dos tres cuatro", "product_type": None},
        {"url": "/7", "shop": "medusa", "title": "shisha"},
        {"url": "/8", "shop": "bakkali", "title": "cachimba"},
    )
    found = sorted((row.url, row.match_shop, row.match_url, row.similarity) for row in products.matches(offers, 0.8).collect())
    assert found == [
        ("/1", "hispa", "/4", 0.8), ("/1", "tgs", "/2", 1.0),
        ("/2", "hispa", "/4", 0.8), ("/2", "zulo", "/1", 1.0),
        ("/3", "hispa", "/4", 1.0), ("/3", "zulo", "/1", 0.8),
        ("/4", "tgs", "/3", 1.0), ("/4", "zulo", "/1", 0.8),
    ]


def test_rejects_that_no_longer_apply_are_gone_from_all_targets(spark):
    root = tempfile.mkdtemp(prefix="vitrina-rejects-")
    targets = [f"{root}/one", f"{root}/two"]
    rejects = spark.createDataFrame(
        [("r1", "zulo", "page", "/a", "no title"), ("r2", "tgs", "feed", "", "missing")], "run_id string, shop string, kind string, item string, reason string"
    )
    runs = spark.createDataFrame([("r1", None), ("r2", None)], "run_id string, started_at timestamp")
    assert reports.republished(rejects, runs, targets).count() == 4
    left = reports.republished(rejects.where("run_id = 'r2'"), runs, targets).select("target", "run_id").collect()
    assert sorted(map(tuple, left)) == [(1, "r2"), (2, "r2")]


def test_rejects_of_other_runs_and_published_offers_stay(spark, sf0001):
    targets = [tempfile.mkdtemp(prefix="vitrina-rejects-") for _ in range(2)]
    offers = crawl.catalog_run(spark, sf0001, targets=targets)
    before = offers.count(), read_table(spark, targets[1], "runs").where("size(statuses) > 0").count()
    found = reports.run_quarantine(spark, sf0001, targets)
    rejected = found.count()
    assert rejected and before == (offers.count(), read_table(spark, targets[1], "runs").where("size(statuses) > 0").count())
    schema = "run_id string, shop string, kind string, item string, reason string"
    new = spark.createDataFrame([("r9", "zulo", "page", "/a", "no title")], schema)
    assert reports.republished(new, new, targets).count() == rejected + 2


@pytest.fixture(scope="module")
def summary(spark, sf0001):
    return reports.shop_run_summary(spark, sf0001).collect()


def test_summary_agrees_with_the_published_loads(spark, sf0001, summary):
    assert len({(row.source, row.run_id, row.shop) for row in summary}) == len(summary)
    offers = {(row.run_id, row.shop): row["count"] for row in crawl.catalog_offers(spark, sf0001).groupBy("run_id", "shop").count().collect()}
    assert {(row.run_id, row.shop): row.offers for row in summary if row.source == "captures" and row.offers} == offers
    loaded = feeds.offer_append(spark, sf0001, targets=[tempfile.mkdtemp(prefix="vitrina-loaded-")])
    assert sum(row.offers for row in summary if row.source == "feeds") == loaded.count()
    rejected = feeds.feed_quarantine(spark, sf0001).count()
    assert sum(sum(row.rejects.values()) for row in summary if row.source == "feeds") == rejected


def test_refreshed_pages_are_offers_rejects_or_unlisted(spark, sf0001):
    found = products.refresh_offers(spark, sf0001)
    rows = found.collect()
    assert rows and len({(row.run_id, row.url) for row in rows}) == len(rows)
    crawled = {row.run_id for row in crawl.header_once(spark, sf0001).collect()}
    assert not crawled & {row.run_id for row in rows} and {row.card_run_id for row in rows} <= crawled
