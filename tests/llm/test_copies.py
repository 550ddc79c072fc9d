"""Exact and near copies against brute force over the same small tables."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from vitrina.llm import exact_dedup, jaccard
from vitrina.llm.graph import components


def _groups(links, nodes):
    root = {node: node for node in nodes}

    def find(node):
        while root[node] != node:
            node = root[node]
        return node

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {node: find(node) for node in nodes}


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda found: found[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _near(texts):
    sets = {key: _shingles(text) for key, text in texts.items()}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    return {key: (len(sets[key]), group) for key, group in _groups(links, sets).items()}


def test_exact_copies(docs):
    texts = {row.doc_id: re.sub(r"[\x20\x09-\x0D]+", " ", row.text or "") for row in docs.collect()}
    found = {row.doc_id: row for row in exact_dedup.exact_duplicates(docs).collect()}
    assert found.keys() == texts.keys()
    for key, text in texts.items():
        same = [other for other in texts if texts[other] == text]
        row = found[key]
        assert (row.keep_id, row.group_size, row.kept) == (min(same), len(same), key == min(same))
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_copies_without_an_id(spark):
    rows = [(None, "a"), (4, "a"), (4, "a"), (None, "b"), (9, "c")]
    found = exact_dedup.exact_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "keep_id", "group_size", "kept")
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(
        map(str, [(None, 4, 3, False), (4, 4, 3, True), (4, 4, 3, True), (None, None, 1, True), (9, 9, 1, True)])
    )


def test_an_index_keeps_what_earlier_loads_brought(spark, scratch):
    index = exact_dedup.DigestIndex(spark, f"{scratch}/index", 4)
    for load in ([(5, b"a"), (6, b"a"), (7, b"b")], [(1, b"a"), (2, b"c")]):
        index.add(spark.createDataFrame(load, "doc_id long, digest binary"))
    again = exact_dedup.DigestIndex(spark, f"{scratch}/index", 4)
    assert sorted((bytes(row.digest), row.keep_id) for row in again.table().collect()) == [(b"a", 5), (b"b", 7), (b"c", 2)]


def test_only_keeps_one_row_of_each_id(docs):
    twice = docs.union(docs)
    kept = exact_dedup.only(twice, docs.where("doc_id < 50").select("doc_id"))
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == list(range(0, 50, 7))


def test_near_copies(docs):
    want = _near({row.doc_id: row.text for row in docs.collect()})
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard.near_duplicates(docs).collect()}
    assert got == want


def test_near_copies_around_the_threshold(spark, monkeypatch):
    """Families of edited texts of all sizes; small blocks force large buckets to be split."""
    monkeypatch.setattr(jaccard, "BLOCK", 4)
    pick, texts = random.Random(5), {}
    for size in (4, 5, 7, 9, 12, 20, 40, 90, 200):
        words = [f"w{pick.randrange(10**6)}" for _ in range(size)]
        for _ in range(14):
            edited = list(words)
            for _ in range(pick.randrange(1 + size // 25 + (size > 8))):
                edited[pick.randrange(size)] = f"e{pick.randrange(10**6)}"
            cut = pick.randrange(1 + size // 8)
            texts[len(texts)] = " ".join(edited[: size - cut])
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {row.doc_id: (row.n_shingles, row.component_id) for row in jaccard.near_duplicates(frame).collect()}
    assert got == _near(texts)


def test_near_copies_through_rows_without_an_id_of_their_own(spark):
    words = [f"w{i}" for i in range(400)]
    a, bridge, b, c, d = (" ".join(words[at : at + 100]) for at in (0, 8, 16, 200, 208))
    rows = [(1, a), (None, bridge), (2, b), (5, c), (5, "zebra " * 9), (6, d), (None, None)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_shingles", "component_id")
    want = [(1, 96, 1), (None, 96, 1), (2, 96, 1), (5, 96, 5), (5, 1, 5), (6, 96, 5), (None, 0, None)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_components_of_random_links(spark):
    pick = random.Random(2)
    links = [(pick.randrange(120), pick.randrange(120)) for _ in range(80)] + [(None, 3)]
    found = {row.node: row.component for row in components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = _groups(links[:-1], range(120))
    assert {node: found.get(node, node) for node in want} == want


@pytest.mark.parametrize("find", [exact_dedup.exact_duplicates, jaccard.near_duplicates])
def test_no_documents(nothing, find):
    assert find(nothing).count() == 0


def test_an_index_with_a_name_knows_earlier_documents(spark, scratch):
    def found(*rows):
        docs = spark.createDataFrame(list(rows), "doc_id long, text string")
        kept = exact_dedup.exact_duplicates(docs, path=f"{scratch}/named-index", buckets=4)
        return {row.doc_id: row.keep_id for row in kept.collect()}

    tables = len(spark.catalog.listTables())
    assert found((5, "a"), (6, "b")) == {5: 5, 6: 6}
    assert found((1, "a "), (2, "a"), (3, "c")) == {1: 1, 2: 5, 3: 3}
    assert len(spark.catalog.listTables()) == tables
