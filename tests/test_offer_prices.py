"""Typed prices of crawled offers against the plain-Python price rule."""

from __future__ import annotations

import os

import pytest

from test_history_bruteforce import _amount
from vitrina.plans import crawl as cr


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_offer_prices_follow_the_price_rule(spark, data_root, name):
    base = os.path.join(data_root, name)
    if not os.path.isdir(base):
        pytest.skip("no such folder")
    rows = cr.offer_prices(spark, base).collect()
    offers = cr.load_crawl(spark, base).offers.count()
    assert len(rows) == offers
    for r in rows:
        lt, st = r.list_price_text, r.sale_price_text
        want_list, want_sale = _amount(lt), _amount(st)
        if lt == "0,00" and st is not None:
            want_list, want_sale = want_sale, None
        assert (r.list_price, r.sale_price) == (want_list, want_sale), (lt, st)
        assert r.price == (want_sale if want_sale is not None else want_list)
