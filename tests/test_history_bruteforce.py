"""Views over accepted feeds checked against plain-Python versions of the same rules.

Accepted feeds, their offers and typed prices are recomputed here from ``feed_files`` with the
standard ``json`` module, then the current catalogue, the price and stock histories and the
cross-shop comparison are derived from them.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd
import pytest

from compare import norm
from test_feeds_bruteforce import Feed, _cut, _findings
from vitrina.plans import history


def _amount(text):
    """Typed price: no spaces, NBSP or currency signs; the last of '.' and ',' is the decimal mark."""
    if text is None:
        return None
    s = re.sub(r"[\s €$£¥]", "", text)
    if "." in s and "," in s:
        if s.rfind(".") > s.rfind(","):
            s = s.replace(",", "")
        else:
            s = s.replace(".", "").replace(",", ".")
    else:
        s = s.replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", s):
        return None
    try:
        return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    except InvalidOperation:
        return None


def _value_text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return str(v)


def _accepted(fs):
    """(feed, observed_at, offers) of every passing feed; offers first by position per URL."""
    out = []
    for f in fs:
        if f.reason:
            continue
        head = _cut(_findings(f.elements[0]))
        sample = _cut(_findings(f.elements[f.sample_pos]))
        if any(x[2] == "ERROR" for x in head + sample):
            continue
        try:
            observed = dt.datetime.strptime(f.header.get("lastUpdate") or "", "%Y-%m-%d %H:%M:%S")
        except (ValueError, TypeError):
            observed = None
        seen = {}
        for pos, e in enumerate(f.elements[1:], start=1):
            if not (isinstance(e, tuple) and e[0] == "obj"):
                continue
            rec = dict(e[1])
            url = _value_text(rec.get("linkProducto"))
            if url in seen:
                continue
            lt, st = _value_text(rec.get("precioOriginal")), _value_text(rec.get("precioRebajado"))
            la, sa = _amount(lt), _amount(st)
            if lt == "0,00" and st is not None:
                la, sa = sa, None
            seen[url] = {
                "url": url, "pos": pos, "title": _value_text(rec.get("titulo")),
                "brand_key": _value_text(rec.get("marca")), "model_key": _value_text(rec.get("modelo")),
                "list_price": la, "sale_price": sa,
                "sold_out": rec.get("agotado") if isinstance(rec.get("agotado"), bool) else None,
            }
        out.append((f, observed, list(seen.values())))
    return out


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def accepted(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip("no such folder")
    rows = pd.read_parquet(os.path.join(base, "feed_files.parquet"))
    return base, _accepted([Feed(r) for r in rows.itertuples()])


def _latest(acc):
    best = {}
    for f, observed, offers in acc:
        shop = f.name.lower()
        key = (observed is not None, observed or dt.datetime.min, f.run_id)
        if shop not in best or key > best[shop][0]:
            best[shop] = (key, f, offers)
    return {shop: (f, offers) for shop, (_, f, offers) in best.items()}


def test_latest_catalog(spark, accepted):
    base, acc = accepted
    want = Counter()
    for shop, (f, offers) in _latest(acc).items():
        for o in offers:
            want[tuple(norm(v) for v in (shop, f.run_id, o["url"], o["title"], o["brand_key"], o["model_key"],
                                          o["list_price"], o["sale_price"], o["sold_out"]))] += 1
    got = Counter(tuple(norm(v) for v in r) for r in history.latest_catalog(spark, base).collect())
    assert got == want


def test_cross_shop_match(spark, accepted):
    base, acc = accepted
    groups: dict[tuple[str, str], list[tuple[Decimal, str]]] = {}
    for shop, (_, offers) in _latest(acc).items():
        for o in offers:
            price = o["sale_price"] if o["sale_price"] is not None else o["list_price"]
            if price is None or not o["brand_key"] or not o["model_key"]:
                continue
            groups.setdefault((o["brand_key"], o["model_key"]), []).append((price, shop))
    want = Counter()
    for (b, m), items in groups.items():
        shops = {s for _, s in items}
        if len(shops) < 2:
            continue
        lo, hi = min(p for p, _ in items), max(p for p, _ in items)
        cheapest = min(s for p, s in items if p == lo)
        want[tuple(norm(v) for v in (b, m, len(shops), len(items), lo, hi, cheapest, hi - lo))] += 1
    got = Counter(tuple(norm(v) for v in r) for r in history.cross_shop_match(spark, base).collect())
    assert got == want


def _observations(acc):
    per = {}
    for f, observed, offers in sorted(acc, key=lambda x: (x[0].path,)):
        shop = f.name.lower()
        for o in offers:
            per.setdefault((shop, o["url"], f.run_id), (observed, o))
    series: dict[tuple[str, str], list] = {}
    for (shop, url, run_id), (observed, o) in per.items():
        series.setdefault((shop, url), []).append((observed, run_id, o))
    for items in series.values():
        items.sort(key=lambda x: (x[0] is not None, x[0] or dt.datetime.min, x[1]))
    return series


def test_price_history(spark, accepted):
    base, acc = accepted
    want = Counter()
    for (shop, url), items in _observations(acc).items():
        prev = None
        for i, (observed, run_id, o) in enumerate(items):
            price = o["sale_price"] if o["sale_price"] is not None else o["list_price"]
            changed = None if price is None or prev is None else price != prev
            want[tuple(norm(v) for v in (shop, url, run_id, observed, price, prev, changed, o["sold_out"]))] += 1
            prev = price
    got = Counter(tuple(norm(v) for v in r) for r in history.price_history(spark, base).select(
        "shop", "url", "run_id", "observed_at", "price", "previous_price", "changed", "sold_out").collect())
    assert got == want


def test_stock_history(spark, accepted):
    base, acc = accepted
    want = Counter()
    for (shop, url), items in _observations(acc).items():
        prev = None
        for i, (observed, run_id, o) in enumerate(items):
            now = o["sold_out"]
            if i == 0:
                event = "new"
            elif now is True and not prev:
                event = "sold_out"
            elif prev is True and now is False:
                event = "restocked"
            else:
                event = "same"
            want[tuple(norm(v) for v in (shop, url, run_id, observed, now, event))] += 1
            prev = now
    got = Counter(tuple(norm(v) for v in r) for r in history.stock_history(spark, base).collect())
    assert got == want
