"""Fingerprints, URL rules and secrets against plain versions. All URLs and secrets are made up."""

from __future__ import annotations

import itertools
import math
import os
import random

from pyspark.sql import functions as F

from vitrina.llm import secrets, url_rules, winnowing
from vitrina.llm.hashing import mix, run_hashes


def _plain_winnow(text, gram, window):
    import numpy as np

    points = np.array([ord(char) for char in text], np.uint64)
    hashes = [int(value) >> 32 for value in run_hashes(mix(points + np.uint64(1)), min(gram, len(text)))]
    kept = []
    for start in range(max(1, len(hashes) - window + 1)):
        part = hashes[start : start + window]
        at = start + max(i for i, value in enumerate(part) if value == min(part))
        if at not in kept:
            kept.append(at)
    return [(hashes[at], at) for at in kept]


def test_winnowing():
    for text in ("abcdefghij" * 9, "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "short", "ß€𝄞" * 30):
        hashes, positions = winnowing.winnowed(text, 5, 7)
        assert [(int(h) & 0xFFFFFFFF, int(p)) for h, p in zip(hashes, positions, strict=True)] == _plain_winnow(text, 5, 7)


def test_fingerprints_of_odd_texts(docs):
    rows = docs.select("doc_id", "text", winnowing.fingerprint(F.col("text")).alias("own"), winnowing.fingerprint(F.concat("text", F.lit(" and more"))).alias("more"))
    rows = rows.select("doc_id", "text", winnowing.as_text(F.col("own")).alias("print"), winnowing.likeness(F.col("own"), F.col("own")).alias("same"), winnowing.likeness(F.col("own"), F.col("more")).alias("near")).collect()
    prints = {row.doc_id: row for row in rows}
    assert prints[0].print == prints[7].print == "" and prints[70].print == prints[77].print != prints[84].print
    assert all(row.same == 1 for row in rows) and prints[70].near > 0.8


def _plain_rule(url, rules):
    if url is None or "://" not in url:
        return None
    rest = url.split("://", 1)[1]
    size = min([rest.find(mark) for mark in "/?#" if mark in rest], default=len(rest))
    host, path = rest[:size].lower(), rest[size:].split("?")[0].split("#")[0]
    fits = [(len(h + p), len(h), v == "block", h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return max(fits)[3] if fits else None


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("a.com", "/en/", "block"), ("w.a.com", "/en/", "allow"), ("b.org", "/p", "block"), ("c.net", "", "block"), ("c.net", "/x/y/", "allow")]
    urls = [None, "", "a.com/en/", "http://", "http://a.com", "http://A.com/en/1", "https://w.a.com/en/?q=/en/", "http://xa.com/en/", "ftp://q.w.a.com/en/a/b#c", "http://b.org/path",
            "http://b.org/q", "http://c.net?x", "http://z.c.net/x/y/z", "http://c.net/x/y", "x://y://a.com/en/", "http://a.com//en/", "http://" + "s." * 300 + "com" + "/d" * 500]
    pages = spark.createDataFrame([*enumerate(urls), (5, urls[5])], "page_id long, url string").withColumn("rule", F.lit(1))
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    rows = url_rules.judge(pages, table).collect()
    assert sorted(row.page_id for row in rows) == sorted([*range(len(urls)), 5])
    verdicts = {h + p: v for h, p, v in rules}
    for row in rows:
        assert row.rule == _plain_rule(urls[row.page_id], rules), urls[row.page_id]
        assert row.verdict == verdicts.get(row.rule, "allow")
    assert {row.verdict for row in url_rules.judge(pages, table.where("false")).collect()} == {"allow"}
    assert url_rules.judge(pages.where("false"), table).count() == 0


def test_secrets(spark, docs):
    vocabulary = secrets.default_vocabulary()
    text = 'é PassWord = "abcdefgh1" token:short AKIAABCDEFGH12345 ' + "0af" * 12 + " pwd: xK9#vQ2!mZ4 passphrase=password secret=ſecretſecret"
    rows = spark.createDataFrame([(text,)], "text string").select(F.explode(secrets.secret_spans(F.col("text"), vocabulary)).alias("s")).select("s.*").collect()
    assert [(row.kind, text[row.start : row.end]) for row in rows] == [
        ("assign", 'PassWord = "abcdefgh1'), ("access", "AKIAABCDEFGH12345"), ("hex", "0af" * 12), ("guess", "xK9#vQ2!mZ4"), ("guess", "ſecretſecret")
    ]
    assert docs.select(F.sum(F.size(secrets.secret_spans(F.col("text"), vocabulary)))).first()[0] == 0


def _plain_guesses(value, ranks):
    best = [0.0]
    for end in range(1, len(value) + 1):
        costs = [best[end - 1] + secrets._character(value[end - 1])]
        for start in range(end):
            part = value[start:end]
            if part in ranks:
                costs.append(best[start] + math.log10(ranks[part] + 1))
            if len(part) > 2 and len(set(part)) == 1:
                costs.append(best[start] + secrets._character(part[0]) + math.log10(len(part)))
            if len(part) > 2 and all(a + b in secrets.WALK for a, b in itertools.pairwise(part)):
                costs.append(best[start] + math.log10(144 * len(part)))
        best.append(min(costs))
    return best[-1]


def test_runs_may_begin_and_end_anywhere():
    """Made-up values, without dates, against all segmentations."""
    ranks = secrets.Ranks({"password": 90, "qwe": 1, "eee": 4, "poi": 2, "rty": 3, "asdf": 1, "aaab": 1})
    pick = random.Random(4)
    values = ["1234567890password", *("".join(pick.choice(["qwe", "r", "ty", "eee", "p", "oi", "asd", "f", "aaa", "b", "345", "password"]) for _ in range(12)) for _ in range(300))]
    for value in values:
        assert math.isclose(secrets.log10_guesses(value, ranks), _plain_guesses(value, ranks)), value
    known = secrets.word_ranks(secrets.default_vocabulary())
    assert secrets.find_secrets("pwd: 1234567890password", known, 9.0) == []
    longest = max(known, key=len)
    assert len(longest) > 20 and secrets.log10_guesses(longest, known) <= math.log10(known[longest] + 1)


def test_guesses_rank_values():
    ranks = secrets.word_ranks(secrets.default_vocabulary())
    cost = [secrets.log10_guesses(value, ranks) for value in ("aaaaaaaa", "password", "qwertyuiop", "19991231", "time2024day", "q8Zr!x0Wp3")]
    assert max(cost[:4]) < 6 and max(cost[:5]) < 9 < cost[5] and secrets.log10_guesses("", ranks) == 0
    assert os.path.isfile(secrets.default_vocabulary())
