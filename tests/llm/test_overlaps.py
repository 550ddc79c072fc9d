"""Overlaps with test items against a plain search for every window. Words and items are made up."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from vitrina.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(char.lower() if "A" <= char <= "Z" else char for char in text or "")


def plain(text, items, window):
    words = WORD.findall(lower(text))
    hit, met = set(), set()
    for item, item_text in items:
        own = WORD.findall(lower(item_text))
        size = min(window, len(own))
        runs = {tuple(own[at : at + size]) for at in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in runs:
                hit.update(range(at, at + size))
                met.update({str(item)} - {"None"})
    return len(words), hit, sorted(met)


def made_up(seed, words):
    pick = random.Random(seed)
    return "".join(pick.choice(["a", "B", "c", "dé", "É", "7"]) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(words))


ITEMS = [(1, made_up(1, 30)), (2, made_up(2, 9)), (10, made_up(3, 3)), (3, "a b"), (4, None), (5, "  !! "), (6, made_up(1, 30)), (None, made_up(9, 12)), (1, made_up(1, 30)), (7, "word " * 40)]


@pytest.mark.parametrize("block_words", [1000, 25])
def test_overlaps_equal_a_plain_search(spark, block_words):
    texts = [None, "", "?!", "a", "A b", "word " * 5000, "wOrD " * 5, "x" * 30_000, made_up(1, 30).upper(), *(made_up(seed, 200) for seed in range(20, 40)), "É. " + made_up(9, 12) + "zz " + made_up(2, 9)]
    docs = spark.createDataFrame([(i % 25, text, "x", 1) for i, text in enumerate(texts)], "doc_id long, text string, items string, n_words int").repartition(3)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    rows = decontamination.find_overlaps(docs, items, 5, block_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n_words, hit, met = plain(row.doc.text, ITEMS, 5)
        assert (row.n_words, row["items"]) == (n_words, met)
        assert {at for span in row.spans for at in range(span.first, span.last)} == hit
        for span in row.spans:
            part = WORD.findall(lower(row.doc.text[span.start : span.end]))
            assert part == WORD.findall(lower(row.doc.text))[span.first : span.last]


def test_long_overlaps_are_cut_out(spark):
    item = "one two three four five six seven"
    texts = [None, f"Keep this text. É, {item.title()}! And this text after that too.", f"so {item}", "one two three", "clean"]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "one")], "item_id long, text string")
    found = decontamination.find_overlaps(docs, items, 6)
    kept = {row.doc_id: row.text for row in decontamination.without_overlaps(found, longest=3).collect()}
    assert kept == {0: None, 1: "Keep this text. É, ! And this text after that too.", 3: "one two three", 4: "clean"}


def test_no_items_and_no_documents(docs, nothing, spark):
    items = spark.createDataFrame([], "item_id long, text string")
    assert docs.count() == decontamination.find_overlaps(docs, items).where(F.size("spans") == 0).count()
    assert decontamination.find_overlaps(nothing, items).count() == 0
