"""Record-level feed views and the published feed tables against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile
import unicodedata
from collections import Counter

import pandas as pd
import pytest

from compare import norm
from test_feeds_bruteforce import Feed, _cut, _findings
from test_history_bruteforce import _value_text
from vitrina.plans import feeds as fl
from vitrina.plans import history

LOADED_AT = "2026-06-01 00:00:00"
EXPAND = {"Æ": "AE", "Œ": "OE", "Ø": "O", "Đ": "D", "Ð": "D", "Ł": "L", "Þ": "TH", "Ħ": "H", "ẞ": "SS"}


def _fold(s: str) -> str:
    out = []
    for ch in s:
        if ch in EXPAND:
            out.append(EXPAND[ch])
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        out.append(base if 0xAA <= ord(ch) < 0x250 and base and base.isascii() else ch)
    return "".join(out)


def _flatten(s):
    if s is None:
        return ""
    u = re.sub(r"[., \-]", "", s.upper()).strip()
    return _fold(u).upper()


def _remove_words(s, stops=("cachimba", "shisha")):
    if s is None:
        return ""
    return " ".join(t for t in s.lower().split() if t not in stops)


def _kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, str):
        return "string"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, list):
        return "list"
    return "object"


def _is_obj(e):
    return isinstance(e, tuple) and len(e) == 2 and e[0] == "obj"


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request, data_root):
    base = os.path.join(data_root, request.param)
    if not os.path.isdir(base):
        pytest.skip("no such folder")
    rows = pd.read_parquet(os.path.join(base, "feed_files.parquet"))
    return base, [Feed(r) for r in rows.itertuples()]


def _offers(fs):
    """(feed, pos, element) for every offer element of every readable feed."""
    for f in fs:
        for pos, e in enumerate((f.elements or [])[1:], start=1):
            yield f, pos, e


def test_catalog_union(spark, case):
    base, fs = case
    want = Counter()
    for f, pos, e in _offers(fs):
        keys = [k for k, _ in e[1]] if _is_obj(e) else []
        want[(f.path, pos, f.shop, len(keys), "colores" in keys)] += 1
    got = Counter(tuple(r) for r in fl.catalog_union(spark, base).collect())
    assert got == want


def test_feed_shape_profile(spark, case):
    base, fs = case
    records, empties = Counter(), Counter()
    for f, _, e in _offers(fs):
        if not _is_obj(e):
            continue
        for k, v in e[1]:
            key = (f.shop, k, _kind(v))
            records[key] += 1
            if v == "" or v == [] or (_is_obj(v) and not v[1]):
                empties[key] += 1
    want = {k: (n, empties[k]) for k, n in records.items()}
    got = {(r.shop, r.key, r.kind): (r.records, r.empties) for r in fl.feed_shape_profile(spark, base).collect()}
    assert got == want


def test_record_text_views(spark, case):
    base, fs = case
    words, keys, segs = {}, {}, {}
    for f, pos, e in _offers(fs):
        if e is None:
            continue
        rec = dict(e[1]) if _is_obj(e) else {}
        title = _value_text(rec.get("titulo"))
        words[(f.path, pos)] = _remove_words(title)
        keys[(f.path, pos)] = _flatten(title)
        link = _value_text(rec.get("linkProducto"))
        image = _value_text(rec.get("imagen"))
        parts = link.split("/") if link is not None else []
        seg = [parts[-i] if len(parts) >= i else None for i in (1, 2, 3)]
        after = None
        if image is not None:
            pieces = image.split("/")
            if "catalog" in pieces and pieces.index("catalog") + 1 < len(pieces):
                after = pieces[pieces.index("catalog") + 1]
        segs[(f.path, pos)] = (*seg, after)
    assert {(r.path, r.pos): r.result for r in fl.remove_words(spark, base).collect()} == words
    assert {(r.path, r.pos): r.key for r in fl.flatten_key(spark, base).collect()} == keys
    got_segs = {(r.path, r.pos): (r.seg_1, r.seg_2, r.seg_3, r.after_catalog) for r in fl.url_segment(spark, base).collect()}
    assert got_segs == segs


def test_image_resize_url(spark, case):
    base, fs = case
    want = Counter()
    for f, pos, e in _offers(fs):
        if not _is_obj(e):
            continue
        rec = dict(e[1])
        photos = rec.get("fotos") if isinstance(rec.get("fotos"), list) else []
        for i, u in enumerate([_value_text(rec.get("imagen")), *photos]):
            resized = None if u is None else re.sub(r"((0|[1-9][0-9]*)x(0|[1-9][0-9]*))\w+", "1050x1200", u)
            want[(f.path, pos, i, u, resized)] += 1
    got = Counter(tuple(r) for r in fl.image_resize_url(spark, base).collect())
    assert got == want


def test_run_timestamps(spark, case):
    base, fs = case
    want = {}
    for f in fs:
        if f.elements is None or f.header is None:
            continue
        text = _value_text(f.header.get("lastUpdate"))
        try:
            crawled = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            if crawled.strftime("%Y-%m-%d %H:%M:%S") != text:
                crawled = None
        except (TypeError, ValueError):
            crawled = None
        want[f.path] = norm((text, crawled, crawled and crawled.strftime("%Y-%m-%d %H:%M:%S"),
                             dt.datetime(2026, 6, 1)))
    got = {r.path: norm((r.last_update, r.crawled_at, r.crawled_text, r.loaded_at))
           for r in fl.run_timestamps(spark, base, loaded_at=LOADED_AT).collect()}
    assert got == want


def _verdicts(fs):
    """Per (run, lower-cased name): pass unless some validated feed of it fails; plus the feeds."""
    per_key: dict[tuple[str, str], list] = {}
    for f in fs:
        if f.reason:
            continue
        head = _cut(_findings(f.elements[0]))
        sample = _cut(_findings(f.elements[f.sample_pos]))
        ok = not any(x[2] == "ERROR" for x in head + sample)
        per_key.setdefault((f.run_id, f.name.lower()), []).append((f, ok, head, sample))
    return per_key


def test_gate_semi_join_and_offer_append(spark, case):
    base, fs = case
    want = Counter()
    for (run_id, shop), feeds in _verdicts(fs).items():
        if not all(ok for _, ok, _, _ in feeds):
            continue
        for f, _, _, _ in feeds:
            for pos, e in enumerate(f.elements[1:], start=1):
                url = _value_text(dict(e[1]).get("linkProducto")) if _is_obj(e) else None
                want[(run_id, shop, pos, url)] += 1
    assert Counter(tuple(r) for r in fl.gate_semi_join(spark, base).collect()) == want
    root = tempfile.mkdtemp(prefix="append-")
    appended = fl.offer_append(spark, base, loaded_at=LOADED_AT, targets=[os.path.join(root, "a")]).collect()
    assert Counter((r.run_id, r.shop, r.pos, r.url) for r in appended) == want
    snap = {}
    for r in appended:
        snap.setdefault((r.run_id, r.shop), set()).add(r.snapshot_id)
    assert all(len(v) == 1 for v in snap.values())
    assert len({next(iter(v)) for v in snap.values()}) == len(snap)
    keys = {(r.run_id, r.shop): r.snapshot_id for r in fl.lineage_keys(spark, base).collect()}
    assert keys == {k: next(iter(v)) for k, v in snap.items()}


def test_snapshots_issues_and_statuses(spark, case):
    base, fs = case
    verdicts = _verdicts(fs)
    root = tempfile.mkdtemp(prefix="load-")
    kw = {"loaded_at": LOADED_AT, "targets": [os.path.join(root, "a"), os.path.join(root, "b")]}

    want_snap = {}
    for (run_id, shop), feeds in verdicts.items():
        if all(ok for _, ok, _, _ in feeds):
            f = feeds[0][0]
            text = _value_text(f.header.get("lastUpdate"))
            try:
                crawled = dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            except (TypeError, ValueError):
                crawled = None
            want_snap[(run_id, shop)] = norm((f.name, _value_text(f.header.get("logo")), crawled, dt.datetime(2026, 6, 1)))
    got_snap = {(r.run_id, r.shop): norm((r.name, r.logo, r.crawled_at, r.loaded_at))
                for r in fl.snapshot_write(spark, base, **kw).collect()}
    assert got_snap == want_snap

    want_issues = Counter()
    for (run_id, _), feeds in verdicts.items():
        for f, _, head, sample in feeds:
            seq = 0
            for pos, found in ((0, head), (f.sample_pos, sample)):
                for key_pos, field, severity, kind in found:
                    seq += 1
                    if severity == "ERROR":
                        msg = f"La propiedad {field or ''} está nulificada"
                    elif kind == "list":
                        msg = f"La propiedad {field} está vacia"
                    else:
                        msg = f"El texto {field} está vacio"
                    want_issues[(run_id, f.name, seq, pos, field, msg, severity, "NON_PROCESSED")] += 1
    got_issues = Counter((r.run_id, r.shop, r.seq, r.pos, r.field, r.message, r.severity, r.state)
                         for r in fl.issue_log(spark, base, **kw).collect())
    assert got_issues == want_issues

    want_status = {}
    for (run_id, shop), feeds in verdicts.items():
        want_status.setdefault(run_id, {})[shop] = all(ok for _, ok, _, _ in feeds)
    got_status = {r.run_id: dict(r.statuses) for r in fl.run_status_update(spark, base, **kw).collect()}
    assert got_status == want_status
    got_map = {r.run_id: (dict(r.statuses), r.n_pass, r.n_fail) for r in fl.run_status_map(spark, base).collect()}
    assert got_map == {k: (v, sum(v.values()), sum(not x for x in v.values())) for k, v in want_status.items()}


def test_multi_target_publish_counts_agree(spark, case):
    base, _ = case
    root = tempfile.mkdtemp(prefix="multi-")
    targets = [os.path.join(root, "a"), os.path.join(root, "b")]
    first = {(os.path.basename(r.target), r.table_name): r.row_count
             for r in fl.multi_target_publish(spark, base, loaded_at=LOADED_AT, targets=targets).collect()}
    again = {(os.path.basename(r.target), r.table_name): r.row_count
             for r in fl.multi_target_publish(spark, base, loaded_at=LOADED_AT, targets=targets).collect()}
    assert first == again
    for table in ("runs", "shop_snapshots", "offers", "issues"):
        assert first[("a", table)] == first[("b", table)]
    assert first[("a", "offers")] == sum(
        r.offers for r in fl.feed_load(spark, base, loaded_at=LOADED_AT, targets=[os.path.join(root, "c")]).collect()
    )


def test_distinct_models_within_five_percent(spark, case):
    base, fs = case
    exact: dict[tuple[str, str], tuple[set, set]] = {}
    for f, _, e in _offers(fs):
        if f.name is None or not _is_obj(e):
            continue
        rec = dict(e[1])
        models, urls = exact.setdefault((f.run_id, f.name.lower()), (set(), set()))
        m = _value_text(rec.get("modelo"))
        if m:
            models.add(m)
        u = _value_text(rec.get("linkProducto"))
        if u is not None:
            urls.add(u)
    got = {(r.run_id, r.shop): (r.models_est, r.urls_est) for r in history.distinct_models_approx(spark, base).collect()}
    assert set(got) == set(exact)
    for key, (models, urls) in exact.items():
        m_est, u_est = got[key]
        assert abs(m_est - len(models)) <= 0.05 * max(len(models), 1)
        assert abs(u_est - len(urls)) <= 0.05 * max(len(urls), 1)

