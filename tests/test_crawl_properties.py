"""Properties of the crawl over captured pages and of its publishing and streaming forms.

These run on the sf0.001 tables and on the small copy with nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from compare import norm
from vitrina.operators import offers as of
from vitrina.operators.profiles import HEADER_NAMES
from vitrina.operators.publish import read_table
from vitrina.plans import crawl as cr
from vitrina.plans import feeds as fl
from vitrina.sources import tables
from vitrina.streaming import ingest

LOADED_AT = "2026-06-01 00:00:00"


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def _rows(df, cols=None):
    cols = cols or df.columns
    return Counter(tuple(norm(v) for v in r) for r in df.select(*cols).collect())


def _table_rows(spark, target, name):
    """Rows of a published table; a table published without rows has no data files to read."""
    try:
        return _rows(read_table(spark, target, name))
    except AnalysisException:
        return Counter()


def test_every_product_page_is_one_offer_or_one_reject(spark, base):
    c = cr.load_crawl(spark, base)
    pages = _rows(c.detail.select("run_id", F.col("href").alias("url"), "capture_id"))
    offers = _rows(c.offers.select("run_id", "url", "capture_id"))
    rejects = _rows(c.rejects.select("run_id", "url", "capture_id"))
    assert offers + rejects == pages
    assert not set(offers) & set(rejects)
    reasons = {r[0] for r in c.rejects.select("reject_reason").distinct().collect()}
    assert reasons <= {
        "missing_title", "missing_price", "missing_currency", "missing_brand", "missing_description",
        "bad_json", "bad_color", "bad_quantity", "bad_spec_table",
    }


def test_one_offer_per_run_and_url(spark, base):
    offers = cr.load_crawl(spark, base).offers
    assert offers.count() == offers.select("run_id", "shop", "url").distinct().count()


def test_offers_do_not_depend_on_partitioning(spark, base):
    seeds = tables.read_seeds(spark, base)
    captures = tables.read_captures(spark, base)
    shuffled = captures.repartition(7).sortWithinPartitions(F.rand(3))
    cols = list(of.OFFER_COLUMNS)
    plain = _rows(cr.Crawl(captures, seeds).offers, cols)
    mixed = _rows(cr.Crawl(shuffled, seeds).offers, cols)
    assert plain == mixed


def test_header_once_and_feed_start(spark, base):
    c = cr.load_crawl(spark, base)
    heads = c.headers
    assert heads.count() == heads.select("run_id", "shop").distinct().count()
    records = cr.feed_records(c)
    firsts = records.where("pos = 0").select("run_id", "shop").distinct().count()
    assert firsts == heads.count()
    # Offer positions of a feed are 1..n without gaps.
    stats = records.where("pos >= 1").groupBy("run_id", "shop").agg(
        F.min("pos").alias("lo"), F.max("pos").alias("hi"), F.count("*").alias("n")
    ).collect()
    assert all(r.lo == 1 and r.hi == r.n for r in stats)


def test_catalog_run_publishes_gated_offers_idempotently(spark, base):
    root = tempfile.mkdtemp(prefix="catalog-")
    targets = [os.path.join(root, "a"), os.path.join(root, "b")]
    first = _rows(cr.catalog_run(spark, base, loaded_at=LOADED_AT, targets=targets))
    again = _rows(cr.catalog_run(spark, base, loaded_at=LOADED_AT, targets=targets))
    assert first == again
    for name in ("runs", "shop_snapshots", "offers", "issues", "quarantine"):
        assert _table_rows(spark, targets[0], name) == _table_rows(spark, targets[1], name), name
    offers = read_table(spark, targets[0], "offers")
    per_pair = offers.groupBy("run_id", "shop").agg(F.countDistinct("snapshot_id").alias("n")).collect()
    assert all(r.n == 1 for r in per_pair)
    assert offers.select("snapshot_id").distinct().count() == len(per_pair)
    # Published offers are exactly the ungated offers of the shops whose status is true.
    runs = read_table(spark, targets[0], "runs").select("run_id", F.explode("statuses").alias("name", "ok"))
    passed = {(r.run_id, r.name) for r in runs.where("ok").collect()}
    ungated = cr.load_crawl(spark, base).offers.select(*of.OFFER_COLUMNS).collect()
    want = Counter(
        tuple(norm(v) for v in r) for r in ungated if (r.run_id, HEADER_NAMES[r.shop].lower()) in passed
    )
    got = _rows(offers.select(*of.OFFER_COLUMNS))
    assert got == want


def test_incremental_ingest_equals_batch_for_due_runs(spark, base):
    root = tempfile.mkdtemp(prefix="ingest-")
    targets = [os.path.join(root, "a"), os.path.join(root, "b")]
    got = _rows(ingest.incremental_ingest(
        spark, base, loaded_at=LOADED_AT, targets=targets, checkpoint=os.path.join(root, "cp")
    ))
    again = _rows(ingest.incremental_ingest(
        spark, base, loaded_at=LOADED_AT, targets=targets, checkpoint=os.path.join(root, "cp")
    ))
    batch = cr.catalog_run(spark, base, loaded_at=LOADED_AT, targets=[os.path.join(root, "batch")])
    due = tables.read_manifests(spark, base).where("source = 'captures' AND finished_at IS NOT NULL")
    want = _rows(batch.join(due.select("run_id").distinct(), "run_id", "left_semi"))
    assert got == want == again


def test_capture_stream_equals_ungated_offers(spark, base):
    root = tempfile.mkdtemp(prefix="capstream-")
    got = _rows(ingest.capture_stream_offers(
        spark, base, target=os.path.join(root, "out"), checkpoint=os.path.join(root, "cp")
    ))
    want = _rows(cr.load_crawl(spark, base).offers.select(*of.OFFER_COLUMNS))
    assert got == want


def test_capture_stream_without_captures_or_offers(spark, sf0001):
    root = tempfile.mkdtemp(prefix="capstream-empty-")
    captures = spark.read.parquet(os.path.join(sf0001, "page_captures.parquet"))
    spark.read.parquet(os.path.join(sf0001, "shop_seeds.parquet")).write.parquet(f"{root}/shop_seeds.parquet")
    for name, rows in (("none", captures.where("false")), ("errors", captures.where("status >= 400"))):
        rows.coalesce(1).write.parquet(f"{root}/{name}/page_captures.parquet")
        spark.read.parquet(f"{root}/shop_seeds.parquet").write.parquet(f"{root}/{name}/shop_seeds.parquet")
        found = ingest.capture_stream_offers(spark, f"{root}/{name}", target=f"{root}/{name}/out", checkpoint=f"{root}/{name}/cp")
        assert found.count() == 0 and found.columns == list(of.OFFER_COLUMNS)


def test_feed_stream_load_equals_batch(spark, base):
    root = tempfile.mkdtemp(prefix="feedstream-")
    got = _rows(ingest.feed_stream_load(
        spark, base, loaded_at=LOADED_AT, targets=[os.path.join(root, "a")], checkpoint=os.path.join(root, "cp")
    ))
    want = _rows(fl.feed_load(spark, base, loaded_at=LOADED_AT, targets=[os.path.join(root, "batch")]))
    assert got == want
    rejects = [
        _rows(table.select("run_id", "shop", "path", "reason"))
        for table in (ingest.streamed_table(spark, os.path.join(root, "a"), "quarantine"), read_table(spark, os.path.join(root, "batch"), "quarantine"))
    ]
    assert rejects[0] == rejects[1]
