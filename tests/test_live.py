"""The live catalogue against a plain run-by-run simulation of made-up crawls and refreshes."""

from __future__ import annotations

import random
import tempfile

from vitrina.plans import live, products

RUNS = 12


def _content(title: str | None):
    return None if title is None else (title, *[None] * 8)


def _history(seed: int):
    """Random runs: crawls list some URLs, with or without an offer, or publish nothing; refreshes visit some."""
    pick = random.Random(seed)
    listed, refreshed, starts = [], [], []
    for number in range(RUNS):
        run = f"r{pick.randrange(1000):03}-{number}"
        starts.append((run, number // 2))
        refresh = pick.random() < 0.3
        for shop in ("tgs", "zulo"):
            if not refresh and pick.random() < 0.2:
                continue
            for url in "abcde":
                title = pick.choice(["x", "x", "y", None])
                if pick.random() < 0.6 and not (refresh and title is None):
                    (refreshed if refresh else listed).append((run, shop, url, _content(title)))
    return starts, listed, refreshed


def _simulate(starts, listed, refreshed):
    """Apply the runs one by one, as a person would keep the catalogue."""
    catalog, changes = {}, set()
    for run, _ in sorted(starts, key=lambda start: (start[1], start[0])):
        here = {(shop, url): content for at, shop, url, content in listed if at == run}
        for offer in [offer for offer in catalog if offer not in here and offer[0] in {shop for shop, _ in here}]:
            del catalog[offer]
            changes.add((run, *offer, "removed", None))
        visits = {(shop, url): content for at, shop, url, content in refreshed if at == run and (shop, url) in catalog}
        for offer, content in (here | visits).items():
            if content is not None and catalog.get(offer) != content:
                changes.add((run, *offer, "updated" if offer in catalog else "added", content[0]))
                catalog[offer] = content
    return catalog, changes


def test_changes_equal_a_run_by_run_simulation(spark):
    row = f"run_id string, shop string, url string, content struct<{live.CONTENT_SCHEMA.replace(' ', ':').replace(',:', ',')}>"
    for seed in range(4):
        starts, listed, refreshed = _history(seed)
        catalog, expected = _simulate(starts, listed, refreshed)
        changes = live.live_changes(
            spark.createDataFrame(starts, "run_id string, started int"), spark.createDataFrame(listed, row), spark.createDataFrame(refreshed, row)
        ).cache()
        found = [(r.run_id, r.shop, r.url, r.change, r.title) for r in changes.collect()]
        assert len(found) == len(expected) and set(found) == expected
        target = tempfile.mkdtemp(prefix="vitrina-live-")
        for _ in range(2):
            stored = live.apply_changes(changes, target).collect()
            assert {(r.shop, r.url): r.title for r in stored} == {offer: content[0] for offer, content in catalog.items()}


def test_changes_apply_to_what_is_stored(spark):
    schema = f"run_id string, started int, shop string, url string, change string, {live.CONTENT_SCHEMA}"
    target = tempfile.mkdtemp(prefix="vitrina-live-")

    def change(run, url, kind, title):
        return (run, int(run[1:]), "zulo", url, kind, *_content(title or ""))

    live.apply_changes(spark.createDataFrame([change("r1", "a", "added", "x"), change("r1", "b", "added", "x")], schema), target)
    live.apply_changes(spark.createDataFrame([change("r2", "a", "removed", None), change("r2", "c", "added", "y")], schema), target)
    assert sorted((row.url, row.title) for row in live.live_catalog(spark, target).collect()) == [("b", "x"), ("c", "y")]
    live.apply_changes(spark.createDataFrame([change("r3", "b", "removed", None), change("r3", "c", "removed", None)], schema), target)
    assert live.live_catalog(spark, target).count() == 0


def test_an_empty_catalogue_starts_no_python_workers(spark):
    target = tempfile.mkdtemp(prefix="vitrina-live-")
    spark.createDataFrame([], "version int").write.parquet(f"{target}/live_versions")
    empty = live.live_catalog(spark, target)
    assert empty.schema.simpleString() == f"struct<shop:string,url:string,{live.CONTENT_SCHEMA.replace(', ', ',').replace(' ', ':')}>"
    assert empty.count() == 0 and "PythonRDD" not in empty._jdf.queryExecution().toRdd().toDebugString()


def test_a_visit_takes_the_card_of_the_latest_earlier_run(spark):
    cards = spark.createDataFrame(
        [("r1", "a", ("old",), 1), ("r3", "a", ("tie",), 3), ("r9", "a", ("new",), 5), ("r1", "b", ("b",), 9)],
        "run_id string, canonical_url string, card struct<href:string>, started int",
    )
    visits = spark.createDataFrame([("r2", "a", 3), ("r4", "a", 3), ("r5", "a", 9), ("r5", "b", 8), ("r5", "c", 9)], "run_id string, canonical_url string, started int")
    found = {(row.run_id, row.canonical_url): (row.card.href, row.card_run_id) for row in products.last_cards(visits, cards).collect()}
    assert found == {("r2", "a"): ("old", "r1"), ("r4", "a"): ("tie", "r3"), ("r5", "a"): ("new", "r9")}
