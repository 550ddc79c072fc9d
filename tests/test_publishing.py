"""Loads that are repeated, changed or broken off: targets show the last load of each run, whole.

The feeds are made up for these tests.
"""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrina.operators import quality as q
from vitrina.operators.publish import DATA_TABLES, read_table
from vitrina.plans import crawl as cr
from vitrina.plans import feeds as fl
from vitrina.sources.tables import FEED_COLUMNS, MANIFEST_COLUMNS
from vitrina.streaming import ingest

STAMP = "2026-01-05 00:00:00"


def _feed(name: str, logo: str | None = "logo.png", offers: int = 2) -> str:
    head = {"name": name, "logo": logo, "lastUpdate": "2026-01-01 10:00:00"}
    return json.dumps([head, *({"linkProducto": f"/{name}/{i}", "titulo": f"T{i}", "tags": []} for i in range(offers))])


def _tables(spark, rows: list[tuple[str, str, str]]) -> str:
    base = tempfile.mkdtemp(prefix="vitrina-feeds-")
    schema = ", ".join(f"{k} {v}" for k, v in FEED_COLUMNS.items() if k != "written_at")
    feeds = spark.createDataFrame([(path, "r1", shop, body) for path, shop, body in rows], schema)
    feeds.withColumn("written_at", F.lit("2026-01-02").cast("timestamp")).write.parquet(f"{base}/feed_files.parquet")
    spark.createDataFrame([], ", ".join(f"{k} {v}" for k, v in MANIFEST_COLUMNS.items())).write.parquet(f"{base}/crawl_manifests.parquet")
    return base


def _targets() -> list[str]:
    root = tempfile.mkdtemp(prefix="vitrina-targets-")
    return [os.path.join(root, "one"), os.path.join(root, "two")]


def _held(spark, target: str, read=read_table) -> dict[str, list]:
    return {name: sorted(map(str, read(spark, target, name).collect())) for name in ("runs", *DATA_TABLES)}


def test_a_changed_retry_leaves_nothing_of_the_first_load(spark):
    both = [("a", "zulo", _feed("Zulo")), ("b", "tgs", _feed("TGS"))]
    one_fails = [("a", "zulo", _feed("Zulo", logo=None)), ("b", "tgs", _feed("TGS")), ("c", "hispa", "broken")]
    used, fresh = _targets(), _targets()
    assert fl.feed_load(spark, _tables(spark, both), loaded_at=STAMP, targets=used).where("status").count() == 2
    changed = _tables(spark, one_fails)
    fl.feed_load(spark, changed, loaded_at=STAMP, targets=used)
    fl.feed_load(spark, changed, loaded_at=STAMP, targets=fresh)
    assert {row.shop for row in read_table(spark, used[0], "offers").collect()} == {"tgs"}
    assert _held(spark, used[0]) == _held(spark, used[1]) == _held(spark, fresh[0])


def test_one_failing_feed_of_a_shop_holds_back_the_others(spark):
    base = _tables(spark, [("a", "zulo", _feed("Zulo")), ("b", "zulo", _feed("zulo", logo=None))])
    row = fl.feed_load(spark, base, targets=_targets()).first()
    assert (row.shop, row.status, row.offers) == ("zulo", False, 0)


def test_a_record_without_keys_has_no_findings(spark):
    rows = spark.createDataFrame([(1, "{}"), (2, None), (3, '{"a": null}')], "id int, record string")
    found = q.findings(q.record_entries(rows, ["id"])).select("id", "key_pos", "field").collect()
    assert sorted(map(tuple, found)) == [(2, 0, None), (3, 1, "a")]


@pytest.mark.parametrize("broken", ["offers", "runs", "second target"])
def test_a_batch_that_breaks_off_is_loaded_once(spark, monkeypatch, broken):
    base = _tables(spark, [("a", "zulo", _feed("Zulo")), ("b", "tgs", _feed("TGS", logo=None)), ("c", "hispa", "broken")])
    targets, whole, checkpoint = _targets(), _targets(), tempfile.mkdtemp(prefix="vitrina-checkpoint-")
    write = ingest.write_table

    def failing(df, target, name, *rest):
        if name == broken or (broken == "second target" and target == targets[1]):
            raise OSError("disk gone")
        write(df, target, name, *rest)

    monkeypatch.setattr(ingest, "write_table", failing)
    with pytest.raises(Exception, match="disk gone"):
        ingest.feed_stream_load(spark, base, loaded_at=STAMP, targets=targets, checkpoint=checkpoint)
    monkeypatch.setattr(ingest, "write_table", write)
    ingest.feed_stream_load(spark, base, loaded_at=STAMP, targets=targets, checkpoint=checkpoint)
    ingest.feed_stream_load(spark, base, loaded_at=STAMP, targets=whole, checkpoint=tempfile.mkdtemp(prefix="vitrina-checkpoint-"))
    assert _held(spark, targets[0]) == _held(spark, targets[1]) == _held(spark, whole[0])


def test_a_late_failing_feed_takes_back_offers_of_its_shop(spark):
    targets = _targets()
    for number, body in enumerate((_feed("Zulo"), _feed("Zulo", logo=None))):
        base = _tables(spark, [(str(number), "zulo", body)])
        batch = spark.read.parquet(f"{base}/feed_files.parquet")
        ingest.load_feed_batch(batch, number, spark, spark.read.parquet(f"{base}/crawl_manifests.parquet"), targets, 0, STAMP)
        assert ingest.streamed_table(spark, targets[1], "offers").count() == (0 if number else 2)


def test_feeds_of_a_run_without_a_shop_are_cleared(spark):
    target = tempfile.mkdtemp(prefix="vitrina-written-") + "/feeds"
    rows = spark.createDataFrame([("zulo", 0, "name", "{}"), ("tgs", 0, "name", "{}")], "shop string, pos int, key_order string, record string")
    assert cr._written_feeds(rows, target, ["shop"]).count() == 2
    assert [row.shop for row in cr._written_feeds(rows.where("shop = 'tgs'"), target, ["shop"]).collect()] == ["tgs"]
