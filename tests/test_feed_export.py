"""Shop feeds built from crawled offers: header first, offers in crawl order, each record's keys in
its shop's order and its values equal to the offer's columns; written feeds read back the same."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from vitrina.operators.profiles import FEED_KEY_ORDER
from vitrina.plans import crawl as cr


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def _pairs(text):
    return json.loads(text, object_pairs_hook=list)


def test_feed_records_follow_the_offers(spark, base):
    c = cr.load_crawl(spark, base)
    records = cr.feed_records(c).collect()
    heads = {(h.run_id, h.shop): h for h in c.headers.collect()}
    offers = {}
    for o in c.offers.collect():
        offers.setdefault((o.run_id, o.shop), []).append(o)
    feeds = {}
    for r in records:
        feeds.setdefault((r.run_id, r.shop), {})[r.pos] = r
    assert set(feeds) == set(heads)
    for key, elements in feeds.items():
        head = dict(_pairs(elements[0].record))
        h = heads[key]
        assert head == {"name": h.name, "logo": h.logo, "lastUpdate": h.last_update}
        ordered = sorted(offers.get(key, []), key=lambda o: (o.seed_pos, o.page_no, o.card_pos))
        assert sorted(elements) == list(range(len(ordered) + 1))
        for pos, o in enumerate(ordered, start=1):
            r = elements[pos]
            pairs = _pairs(r.record)
            keys = [k for k, _ in pairs]
            assert keys == ["linkProducto", *FEED_KEY_ORDER[o.shop].split()]
            assert r.key_order == ",".join(keys)
            rec = dict(pairs)
            assert rec["linkProducto"] == o.url
            assert (rec["titulo"], rec["precioOriginal"], rec["precioRebajado"], rec["divisa"], rec["tipo"]) == (
                o.title, o.list_price_text, o.sale_price_text, o.currency, o.product_type)
            assert (rec["marca"], rec["modelo"], rec["agotado"], rec["cantidad"]) == (
                o.brand_key, o.model_key, o.sold_out, o.quantity)


def test_feed_write_reads_back_the_export(spark, base):
    run_id = cr.latest_crawl_run(spark, base)
    target = os.path.join(tempfile.mkdtemp(prefix="feeds-"), "feeds")
    first = sorted(tuple(r) for r in cr.feed_write(spark, base, run_id=run_id, target=target).collect())
    again = sorted(tuple(r) for r in cr.feed_write(spark, base, run_id=run_id, target=target).collect())
    export = cr.shop_feed_export(spark, base).where(F.col("run_id") == run_id)
    want = sorted(tuple(r) for r in export.select("shop", "pos", "key_order", "record").collect())
    assert first == again
    assert [(s, p, k, _pairs(t)) for s, p, k, t in first] == [(s, p, k, _pairs(t)) for s, p, k, t in want]
