"""Feed-load queries checked against a plain-Python version of the same rules.

The Python side reads ``feed_files`` with pandas and parses each body with the standard ``json``
module, keeping objects as ordered key/value pairs, then applies the load rules one feed at a time.
It runs on the sf0.01 tables and on the small copy with nulls and repeated rows.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import Counter

import pandas as pd
import pytest

from vitrina.plans import feeds

SHOPS = ("bakkali", "bengala", "hispa", "medusa", "tgs", "zulo")
EXEMPT = {"preciorebajado", "cantidad", "shortdesc"}


def _pairs(text):
    return json.loads(text, object_pairs_hook=lambda kv: ("obj", kv))


def _canon(v):
    """Parsed JSON as a comparable value; objects keep key order."""
    if isinstance(v, tuple) and len(v) == 2 and v[0] == "obj":
        return ("obj", tuple((k, _canon(x)) for k, x in v[1]))
    if isinstance(v, list):
        return tuple(_canon(x) for x in v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    return v


def _canon_text(text):
    return None if text is None else _canon(_pairs(text))


def _text(v):
    """A header value as text: strings as written, other scalars as JSON text, null as None."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v)


class Feed:
    def __init__(self, row, seed=0):
        self.path, self.run_id, self.shop = row.path, row.run_id, row.shop
        self.elements = None
        self.reason = None
        body = row.body
        if body is None:
            self.reason = "missing"
            return
        if body.strip() == "":
            self.reason = "blank"
            return
        try:
            parsed = _pairs(body)
        except ValueError:
            parsed = None
        if not isinstance(parsed, list):
            self.reason = "malformed"
            return
        self.elements = parsed
        n = len(parsed)
        header = parsed[0] if n else None
        self.header = dict(header[1]) if isinstance(header, tuple) else None
        self.name = _text(self.header.get("name")) if self.header else None
        self.sample_pos = None
        if n >= 2:
            self.sample_pos = min(
                range(1, n), key=lambda p: hashlib.md5(f"{seed}:{self.run_id}:{p}".encode()).hexdigest()
            )
        if n == 1:
            self.reason = "header_only"
        elif self.header is None or self.name is None:
            self.reason = "bad_header"
        elif parsed[self.sample_pos] is None:
            self.reason = "null_record"


def _findings(element):
    """(key_pos, field, severity, kind) of one element, before the first-error cut."""
    if element is None:
        return [(0, None, "ERROR", None)]
    if not (isinstance(element, tuple) and element[0] == "obj"):
        return []
    out = []
    for i, (k, v) in enumerate(element[1], start=1):
        if k.lower() in EXEMPT:
            continue
        if v is None:
            out.append((i, k, "ERROR", None))
        elif v == []:
            out.append((i, k, "WARNING", "list"))
        elif v == "":
            out.append((i, k, "WARNING", "text"))
    return out


def _cut(found):
    errors = [f[0] for f in found if f[2] == "ERROR"]
    return [f for f in found if not errors or f[0] <= min(errors)]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip("no such folder")
    rows = pd.read_parquet(os.path.join(base, "feed_files.parquet"))
    return base, [Feed(r) for r in rows.itertuples()]


def test_feed_read(spark, case):
    base, fs = case
    want = Counter(
        (f.path, f.run_id, f.shop, i, _canon(e)) for f in fs if f.elements is not None for i, e in enumerate(f.elements)
    )
    got = Counter(
        (r.path, r.run_id, r.shop, r.pos, _canon_text(r.record)) for r in feeds.feed_read(spark, base).collect()
    )
    assert got == want


def test_feed_split(spark, case):
    base, fs = case
    want = {
        f.path: (f.run_id, f.name, _text(f.header.get("logo")), _text(f.header.get("lastUpdate")), len(f.elements) - 1)
        for f in fs if f.elements is not None and f.header is not None
    }
    got = {r.path: (r.run_id, r.name, r.logo, r.last_update, r.offers) for r in feeds.feed_split(spark, base).collect()}
    assert got == want


def test_feed_quarantine(spark, case):
    base, fs = case
    manifests = pd.read_parquet(os.path.join(base, "crawl_manifests.parquet"))
    present = {(f.run_id, f.shop) for f in fs}
    want = Counter((f.run_id, f.shop, f.path, f.reason) for f in fs if f.reason)
    for run_id in set(manifests.loc[manifests.source == "feeds", "run_id"]):
        for shop in SHOPS:
            if (run_id, shop) not in present:
                want[(run_id, shop, None, "missing")] += 1
    got = Counter((r.run_id, r.shop, r.path, r.reason) for r in feeds.feed_quarantine(spark, base).collect())
    assert got == want


def test_sample_one(spark, case):
    base, fs = case
    want = {
        f.path: (f.run_id, f.sample_pos, _canon(f.elements[f.sample_pos]))
        for f in fs if f.elements is not None and f.sample_pos is not None
    }
    got = {r.path: (r.run_id, r.pos, _canon_text(r.record)) for r in feeds.sample_one(spark, base).collect()}
    assert got == want


def test_required_nulls_and_empty_warnings(spark, case):
    base, fs = case
    nulls, empties, cut = Counter(), Counter(), Counter()
    for f in fs:
        for i, e in enumerate(f.elements or []):
            found = _findings(e)
            for key_pos, field, severity, kind in found:
                if severity == "ERROR":
                    nulls[(f.path, i, key_pos, field)] += 1
                else:
                    empties[(f.path, i, key_pos, field, kind)] += 1
            for key_pos, field, severity, _ in _cut(found):
                cut[(f.path, i, key_pos, field, severity)] += 1
    got_nulls = Counter((r.path, r.pos, r.key_pos, r.field) for r in feeds.required_nulls(spark, base).collect())
    got_empty = Counter((r.path, r.pos, r.key_pos, r.field, r.kind) for r in feeds.empty_warnings(spark, base).collect())
    got_cut = Counter(
        (r.path, r.pos, r.key_pos, r.field, r.severity) for r in feeds.first_error_cut(spark, base).collect()
    )
    assert got_nulls == nulls
    assert got_empty == empties
    assert got_cut == cut


def _gate(fs):
    out = {}
    for f in fs:
        if f.reason:
            continue
        head = _cut(_findings(f.elements[0]))
        sample = _cut(_findings(f.elements[f.sample_pos]))
        header_ok = not any(x[2] == "ERROR" for x in head)
        sample_ok = not any(x[2] == "ERROR" for x in sample)
        warnings = sum(x[2] == "WARNING" for x in head + sample)
        errors = sum(x[2] == "ERROR" for x in head + sample)
        out[f.path] = (f, header_ok, sample_ok, warnings, errors)
    return out


def test_shop_gate(spark, case):
    base, fs = case
    want = {p: (f.run_id, f.shop, h, s, h and s) for p, (f, h, s, _, _) in _gate(fs).items()}
    got = {
        r.path: (r.run_id, r.shop, r.header_ok, r.sample_ok, r.passed) for r in feeds.shop_gate(spark, base).collect()
    }
    assert got == want


def test_feed_load(spark, case):
    base, fs = case
    acc: dict[tuple[str, str], list] = {}
    for f, h, s, w, e in _gate(fs).values():
        key = (f.run_id, f.name.lower())
        status, offers, warnings, errors = acc.get(key, [True, 0, 0, 0])
        passed = h and s
        acc[key] = [status and passed, offers + (len(f.elements) - 1 if passed else 0), warnings + w, errors + e]
    want = {k: tuple(v) for k, v in acc.items()}
    got = {
        (r.run_id, r.shop): (r.status, r.offers, r.warnings, r.errors)
        for r in feeds.feed_load(spark, base, loaded_at="2026-06-01 00:00:00").collect()
    }
    assert got == want
