"""Redirect chains checked against a plain-Python walk over the same captures.

The wanted URLs (listing URLs and resolved links of each run) come from the Spark queries that
produce them; the walk itself, the latest capture per URL and the stop rules are recomputed here.
"""

from __future__ import annotations

import os
from collections import Counter
from urllib.parse import urljoin

import pandas as pd
import pytest

from vitrina.plans import crawl as cr

REDIRECTS = {301, 302, 303, 307, 308}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip("no such folder")
    return path


def test_redirect_chains_match_python_walk(spark, base):
    caps = pd.read_parquet(os.path.join(base, "page_captures.parquet"),
                           columns=["capture_id", "run_id", "url", "status", "location", "fetched_at"])
    caps = caps.sort_values(["fetched_at", "capture_id"])
    latest = {(r.run_id, r.url): (int(r.status), r.location) for r in caps.itertuples()}

    listing = cr.frontier_pages(spark, base).select("run_id", "url").collect()
    fanout = {(r.shop, r.page_no, r.url) for r in cr.page_fanout(spark, base).collect()}
    zulo_listing = {u for shop, n, u in fanout if shop == "zulo" and n >= 2}
    listing_urls = {u for _, _, u in fanout}
    wanted: dict[tuple[str, str], bool] = {}
    for r in listing:
        if r.url in listing_urls:
            key = (r.run_id, r.url)
            wanted[key] = wanted.get(key, False) or r.url in zulo_listing
    for r in cr.url_resolve(spark, base).select("run_id", "resolved").collect():
        wanted.setdefault((r.run_id, r.resolved), False)

    want = Counter()
    for (run_id, url), no_follow in wanted.items():
        if (run_id, url) not in latest:
            continue
        cur, hops, seen = url, 0, [url]
        status, location = latest[(run_id, cur)]
        stop = None
        if no_follow or status not in REDIRECTS or location is None:
            stop = "page"
        while stop is None and hops < 10:
            cur = urljoin(cur, location)
            hops += 1
            if cur in seen:
                stop = "loop"
            elif (run_id, cur) not in latest:
                status, location, stop = None, None, "missing"
            else:
                status, location = latest[(run_id, cur)]
                if status not in REDIRECTS or location is None:
                    stop = "page"
            seen.append(cur)
        want[(run_id, url, cur, status, hops, stop or "limit")] += 1

    got = Counter(
        (r.run_id, r.url, r.final_url, r.final_status, r.hops, r.stop)
        for r in cr.redirect_resolve(spark, base).collect()
    )
    assert got == want
