"""The page store parses a body once per profile. All pages are made up."""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyspark.sql import functions as F

from vitrina.operators import html, page_store
from vitrina.operators.html import extract
from vitrina.operators.profiles import field_registry
from vitrina.plans import crawl

SCHEMA = "capture_id long, run_id string, shop string, role string, html string"


def page(number):
    return f"<html><h1>Pipe {number}</h1><a href='/p{number}'>more</a></html>"


def captured(spark, *more):
    rows = [(i, "r1", "zulo", "product" if i % 2 else "listing", page(i % 6)) for i in range(12)]
    rows += [rows[3], (20, "r1", "zulo", "product", None), (21, "r1", "nowhere", "product", page(1))]
    return spark.createDataFrame([*rows, *more], SCHEMA)


def test_only_new_bodies_and_profiles_are_parsed(spark, scratch):
    path = f"{scratch}/fields-{uuid.uuid4().hex}"

    def parsed(*more, **options):
        store = page_store.PageStore(captured(spark, *more), path, **options)
        return store.fill(store._named(store.captured.drop("html")))

    assert parsed() == 6
    assert parsed() == 0
    # A new run brings a page that changed, one that didn't, and one that another role reads.
    new = [(30, "r2", "zulo", "product", page(99)), (31, "r2", "zulo", "product", page(1)), (32, "r2", "zulo", "listing", page(1))]
    assert parsed(*new) == 2
    versions = page_store.profile_versions() | {"zulo:product": "zulo-product-new"}
    assert parsed(*new, versions=versions) == 4


def test_fields_are_those_of_the_page(spark, scratch):
    pages = captured(spark)
    store = page_store.PageStore(pages, f"{scratch}/fields-{uuid.uuid4().hex}")
    rows = store.with_fields(pages.select("capture_id", "run_id", "shop", "role", F.lit("x").alias("url"))).collect()
    # A second job that parsed the same pages at the same time leaves their fields twice.
    store.stored().write.partitionBy("profile").parquet(f"{store.path}-again")
    spark.read.parquet(f"{store.path}-again").write.mode("append").partitionBy("profile").parquet(store.path)
    assert len(rows) == 15 == store.with_fields(pages.drop("html")).count()
    bodies = {row.capture_id: row.html for row in pages.collect()}
    for row in rows:
        assert row.url == "x"
        assert row.fields == dict(extract(bodies[row.capture_id], field_registry().get(f"{row.shop}:{row.role}", ())))


def test_steps_that_need_ids_read_no_product_page(spark, sf0001, monkeypatch):
    read = []
    plain = page_store.PageStore.with_fields

    def noted(self, pages):
        read.append({row.role for row in pages.select("role").distinct().collect()})
        return plain(self, pages)

    monkeypatch.setattr(page_store.PageStore, "with_fields", noted)
    for query in (crawl.frontier_pages, crawl.card_detail_join):
        assert query(spark, sf0001).count() > 0
    assert read == [{"seed", "listing"}] * 2


def test_pages_reach_python_a_few_megabytes_at_a_time(spark, scratch, monkeypatch):
    @F.arrow_udf(html.FIELDS_TYPE)
    def noted(keys: pa.Array, pages: pa.Array) -> pa.Array:
        return pa.array([[("bytes", [str(pages.nbytes)])]] * len(pages), pa.map_(pa.string(), pa.list_(pa.string())))

    monkeypatch.setattr(page_store, "_extract", noted)
    body = F.concat(F.col("id").cast("string"), F.repeat(F.lit("x"), 100_000))
    pages = spark.range(0, 300, 1, 1).select(
        F.col("id").alias("capture_id"), F.lit("r1").alias("run_id"), F.lit("zulo").alias("shop"), F.lit("product").alias("role"), body.alias("html")
    )
    before = spark.conf.get(page_store.BATCH_SETTING)
    store = page_store.PageStore(pages, f"{scratch}/fields-{uuid.uuid4().hex}")
    assert store.fill(store._named(pages.drop("html"))) == 300
    sizes = [int(row.fields["bytes"][0]) for row in store.stored().collect()]
    assert len(sizes) == 300 and max(sizes) < 6_000_000
    assert spark.conf.get(page_store.BATCH_SETTING) == before
