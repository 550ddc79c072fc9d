"""Each query that plain SQL can state is compared with its reference SQL, run by DuckDB over the
same input tables, on the sf0.01 tables and on the small copy with nulls and repeated rows."""

from __future__ import annotations

import pytest

from compare import assert_same, duck
from vitrina.plans import crawl, feeds, oracles

CASES = {
    "seed_catalog": (crawl.seed_catalog, oracles.SEED_CATALOG_SQL),
    "page_fanout": (crawl.page_fanout, oracles.PAGE_FANOUT_SQL),
    "capture_scan": (crawl.capture_scan, oracles.CAPTURE_SCAN_SQL),
    "capture_latest": (crawl.capture_latest, oracles.CAPTURE_LATEST_SQL),
    "status_filter": (crawl.status_filter, oracles.STATUS_FILTER_SQL),
    "robots_filter": (crawl.robots_filter, oracles.ROBOTS_FILTER_SQL),
    "run_open": (feeds.run_open, oracles.RUN_OPEN_SQL),
    "type_lookup": (crawl.type_lookup, oracles.TYPE_LOOKUP_SQL),
    "header_once": (crawl.header_once, oracles.HEADER_ONCE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    query, sql = CASES[name]
    assert_same(query(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_odd(spark, odd, name):
    query, sql = CASES[name]
    assert_same(query(spark, odd), duck(odd), sql)
