"""Price levels against a plain least-squares fit, and filled fields against the feeds read as JSON."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import date

import numpy as np
import pytest

from vitrina.plans import crawl, market, reports

PRICES = "product_type string, shop string, url string, month date, price decimal(12,2)"


def _levels(rows):
    """Fit one dummy per offer and month; the smallest norm leaves the months relative to their mean."""
    offers, months = sorted({row[2] for row in rows}), sorted({row[3] for row in rows})
    design = np.zeros((len(rows), len(offers) + len(months)))
    for at, row in enumerate(rows):
        design[at, offers.index(row[2])] = design[at, len(offers) + months.index(row[3])] = 1
    fit = np.linalg.lstsq(design, np.log([float(row[4]) for row in rows]), rcond=None)[0][len(offers):]
    return {month: 100 * math.exp(level - fit[0]) for month, level in zip(months, fit, strict=True)}


def test_index_equals_a_plain_fit(spark):
    pick = random.Random(5)
    rows = [
        ("cachimba", "zulo", f"/{offer}", date(2026, month, 1), pick.randrange(500, 9000) / 100)
        for offer in range(12) for month in range(1, 8) for _ in range(pick.choice([0, 1, 1, 2]))
    ]
    frame = spark.createDataFrame(rows, PRICES.replace("decimal(12,2)", "double"))
    found = {row.month: row for row in market.monthly_index(frame).collect()}
    assert {month: row.price_index for month, row in found.items()} == pytest.approx(_levels(rows))
    assert {month: row.offers for month, row in found.items()} == {month: len({row[2] for row in rows if row[3] == month}) for month in found}


def test_months_without_a_link_have_no_index(spark):
    months = [date(2026, month, 1) for month in range(1, 6)]
    rows = [
        ("carbon", "zulo", "/a", months[0], 10.0), ("carbon", "zulo", "/a", months[2], 20.0), ("carbon", "tgs", "/b", months[2], 5.0),
        ("carbon", "tgs", "/b", months[4], 10.0), ("carbon", "tgs", "/c", months[1], 1.0), ("carbon", "tgs", "/c", months[3], 2.0),
        ("carbon", "tgs", "/d", months[0], 0.0), ("carbon", "tgs", "/d", months[1], None), (None, "tgs", "/d", months[0], 1.0),
        ("melaza", "tgs", "/e", months[3], 7.0),
    ]
    found = market.monthly_index(spark.createDataFrame(rows, PRICES.replace("decimal(12,2)", "double"))).collect()
    levels = {(row.product_type, row.month.month): row.price_index and round(row.price_index, 6) for row in found}
    assert levels == {("carbon", 1): 100, ("carbon", 2): None, ("carbon", 3): 200, ("carbon", 4): None, ("carbon", 5): 400, ("melaza", 4): 100}


def test_filled_fields_equal_those_of_the_feeds(spark, sf001):
    c = crawl.load_crawl(spark, sf001)
    records, filled = Counter(), Counter()
    for row in crawl.feed_records(c).where("pos > 0").collect():
        for key, value in json.loads(row.record).items():
            records[row.run_id, row.shop, key] += 1
            filled[row.run_id, row.shop, key] += value is not None and value not in ("", [], {}, [{}])
    for row in c.evaluated.select("run_id", "shop", "reject_reason").collect():
        records[row.run_id, row.shop, "page"] += 1
        filled[row.run_id, row.shop, "page"] += row.reject_reason is None
    found = {(row.run_id, row.shop, row.field): (row.records, row.filled) for row in reports.filled_fields(c.evaluated).collect()}
    assert found == {key: (count, filled[key]) for key, count in records.items()}


def test_a_field_breaks_when_its_share_halves(spark):
    fields = spark.createDataFrame(
        [("r1", "tgs", "titulo", 10, 10), ("r2", "tgs", "titulo", 10, 5), ("r3", "tgs", "titulo", 10, 2), ("r4", "tgs", "titulo", 4, 0), ("r5", "tgs", "titulo", 4, 0), ("r2", "zulo", "titulo", 1, 0)],
        "run_id string, shop string, field string, records long, filled long",
    )
    days = {"r1": 1, "r2": 3, "r3": 3, "r4": 4, "r5": 5}
    headers = spark.createDataFrame([(run, shop, f"2026-01-0{day} 00:00:00") for run, day in days.items() for shop in ("tgs", "zulo")], "run_id string, shop string, last_update string")
    found = {(row.run_id, row.shop): (row.previous_share, row.broken) for row in reports.broken_fields(fields, headers, 0.5).collect()}
    assert found == {
        ("r1", "tgs"): (None, None), ("r2", "tgs"): (1.0, False), ("r3", "tgs"): (0.5, True), ("r4", "tgs"): (0.2, True),
        ("r5", "tgs"): (0.0, False), ("r2", "zulo"): (None, None),
    }
