"""Column functions checked against plain-Python versions of the same rules and fixed examples.

Inputs are small hand-made rows, including nulls, empty text, NBSP, tabs, accents and ligatures.
"""

from __future__ import annotations

import itertools
import json
import random
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from vitrina.functions import text as tx
from vitrina.functions.jsonfmt import number_text, quoted_numbers
from vitrina.functions.urls import canonical_url, resolve_url

STOPS = ["cachimba", "shisha"]


def _random_texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    words = ["Cachimba", "cachimba", "SHISHA", "shishas", "Año", "2.0", "Ærø", "straße", "x-1", "a,b",
             "Ñandú", "ÉLITE", "mini", "café", "Œuvre", "Ø", "Ł", "ı"]
    gaps = [" ", "  ", " ", "\t", "\n", "   "]
    out = []
    for _ in range(n):
        k = rnd.randint(0, 6)
        parts = [rnd.choice(gaps) if rnd.random() < 0.3 else ""]
        for _ in range(k):
            parts.append(rnd.choice(words))
            parts.append(rnd.choice(gaps))
        out.append("".join(parts))
    return out


def _remove_words_py(s: str | None, stops: list[str]) -> str:
    if s is None:
        return ""
    return " ".join(t for t in s.lower().split() if t not in stops)


def test_remove_words_matches_python(spark):
    texts = _random_texts(300, 1) + [None, "", "   ", "cachimba", "Cachimba cachimba X"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    stops = F.array(*[F.lit(w) for w in STOPS])
    got = {r.i: r.r for r in df.select("i", tx.remove_words(F.col("t"), stops).alias("r")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _remove_words_py(t, STOPS), repr(t)


def test_remove_words_ignores_multi_word_and_null_stops(spark):
    df = spark.createDataFrame([("Al Fakher cachimba",)], "t string")
    stops = F.array(F.lit("al fakher"), F.lit(None).cast("string"), F.lit("CACHIMBA"))
    assert df.select(tx.remove_words(F.col("t"), stops)).first()[0] == "al fakher"


@pytest.mark.parametrize(
    "text,key",
    [
        ("Cachimba Año 2.0", "CACHIMBAANO20"),
        ("A/B & C", "A/B&C"),
        ("  Ærø-Straße, Ñandú. ", "AEROSTRASSENANDU"),
        ("\tÉlite ", "ELITE"),
        ("Œuvre Łódź", "OEUVRELODZ"),
        (None, ""),
        ("", ""),
        ("дом", "ДОМ"),
    ],
)
def test_flatten_key_examples(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.flatten_key(F.col("t"))).first()[0] == key


def test_flatten_key_is_idempotent(spark):
    texts = _random_texts(300, 2)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(tx.flatten_key(F.col("t")).alias("k"))
    rows = once.select("k", tx.flatten_key(F.col("k")).alias("kk")).collect()
    assert all(r.k == r.kk for r in rows)
    assert not any(ch in r.k for r in rows for ch in ".,- ")


def test_strip_tags_matches_python(spark):
    texts = [
        "<p>a &amp; <b>b</b></p>",
        "<div\nclass='x'>kept</div>",
        "a < b > c",
        "no tags",
        "<<a>>",
        "<p>multi\nline</p>",
        None,
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.s for r in df.select("i", tx.strip_tags(F.col("t")).alias("s")).collect()}
    for i, t in enumerate(texts):
        want = None if t is None else re.sub(r"<[^\n]*?>", "", t)
        assert got[i] == want, repr(t)
    assert got[0] == "a &amp; b"


@pytest.mark.parametrize(
    "url,resized",
    [
        ("https://x.example/img/a-600x315w.jpg", "https://x.example/img/a-1050x1200.jpg"),
        ("https://x.example/img/a-550x550.jpg", "https://x.example/img/a-1050x1200.jpg"),
        ("https://x.example/img/a-5x5.jpg", "https://x.example/img/a-5x5.jpg"),
        ("https://x.example/cache/80x80_crop/a-80x80b.png", "https://x.example/cache/1050x1200/a-1050x1200.png"),
        ("https://x.example/a-012x3q.jpg", "https://x.example/a-01050x1200.jpg"),
        (None, None),
    ],
)
def test_image_resize_url(spark, url, resized):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(tx.image_resize_url(F.col("u"))).first()[0] == resized


@pytest.mark.parametrize(
    "text,amount",
    [
        ("14,96", Decimal("14.96")),
        ("19.95", Decimal("19.95")),
        ("1.234,50", Decimal("1234.50")),
        ("1,234.50", Decimal("1234.50")),
        ("0,00€", Decimal("0.00")),
        ("1 234,50 €", Decimal("1234.50")),
        ("12", Decimal("12.00")),
        ("abc", None),
        ("", None),
        (None, None),
        ("1,2,3", None),
    ],
)
def test_parse_amount(spark, text, amount):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(tx.parse_amount(F.col("t"))).first()[0] == amount


def test_text_pieces(spark):
    df = spark.createDataFrame(
        [("https://s.example/shop/brand-x/model-y/", "1 234,50 €", "https://s.example/img/catalog/acme/p.jpg")],
        "u string, p string, i string",
    )
    r = df.select(
        tx.url_segment(F.col("u"), 1).alias("s1"),
        tx.url_segment(F.col("u"), 2).alias("s2"),
        tx.url_segment(F.col("u"), 3).alias("s3"),
        tx.space_token(F.col("p"), 2).alias("amount"),
        tx.space_token(F.col("p"), 1).alias("currency"),
        tx.segment_after(F.col("i"), "catalog").alias("brand"),
        tx.segment_after(F.col("u"), "catalog").alias("none"),
        tx.last_char(F.col("p")).alias("last"),
        tx.drop_last_char(F.col("p")).alias("rest"),
    ).first()
    assert (r.s1, r.s2, r.s3) == ("", "model-y", "brand-x")
    assert (r.amount, r.currency) == ("234,50", "€")
    assert (r.brand, r.none) == ("acme", None)
    assert (r.last, r.rest) == ("€", "1 234,50 ")


# Reference resolution examples with base "http://a/b/c/d;p?q" (RFC 3986, section 5.4).
RFC3986_BASE = "http://a/b/c/d;p?q"
RFC3986_EXAMPLES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"), ("g?y", "http://a/b/c/g?y"),
    ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"), ("g?y#s", "http://a/b/c/g?y#s"),
    (";x", "http://a/b/c/;x"), ("g;x", "http://a/b/c/g;x"), ("g;x?y#s", "http://a/b/c/g;x?y#s"),
    ("", "http://a/b/c/d;p?q"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"), ("..", "http://a/b/"),
    ("../", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"), ("../../", "http://a/"),
    ("../../g", "http://a/g"),
    ("../../../g", "http://a/g"), ("../../../../g", "http://a/g"), ("/./g", "http://a/g"),
    ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"), ("g..", "http://a/b/c/g.."),
    ("..g", "http://a/b/c/..g"), ("./../g", "http://a/b/g"), ("./g/.", "http://a/b/c/g/"),
    ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"), ("g;x=1/./y", "http://a/b/c/g;x=1/y"),
    ("g;x=1/../y", "http://a/b/c/y"), ("g?y/./x", "http://a/b/c/g?y/./x"), ("g?y/../x", "http://a/b/c/g?y/../x"),
    ("g#s/./x", "http://a/b/c/g#s/./x"), ("g#s/../x", "http://a/b/c/g#s/../x"),
]


def test_resolve_url_rfc3986_examples(spark):
    df = spark.createDataFrame([(RFC3986_BASE, h, w) for h, w in RFC3986_EXAMPLES], "b string, h string, w string")
    rows = df.select("h", "w", resolve_url(F.col("b"), F.col("h")).alias("r")).collect()
    bad = [(r.h, r.w, r.r) for r in rows if r.r != r.w]
    assert not bad


@pytest.mark.parametrize(
    "url,key",
    [
        ("https://s.example/p?b=2&a=1#top", "https://s.example/p?a=1&b=2"),
        ("https://s.example/p#frag", "https://s.example/p"),
        ("https://s.example/p?", "https://s.example/p?"),
            ("https://s.example/p?#frag", "https://s.example/p?"),
        ("https://S.example/P?z=1", "https://S.example/P?z=1"),
        (None, None),
    ],
)
def test_canonical_url(spark, url, key):
    df = spark.createDataFrame([(url,)], "u string")
    assert df.select(canonical_url(F.col("u"))).first()[0] == key


@pytest.mark.parametrize(
    "text,key",
    [("Nº 5", "NO5"), ("1ª", "1A"), ("Ạ-ḍ", "AD"), ("Cafe\u0301", "CAFE"), ("Straße", "STRASSE"), ("\u00a0.x\u00a0", "X")],
)
def test_flatten_key_gives_upper_case_ascii_for_good(spark, text, key):
    df = spark.createDataFrame([(text,)], "t string").select(tx.flatten_key(F.col("t")).alias("k"))
    assert df.select("k", tx.flatten_key(F.col("k"))).first() == (key, key)


def test_number_text_keeps_the_digits_as_written(spark):
    text = '{"old": {"price": 7}, "price": 12.50, "name": "a", "none": null}'
    df = spark.createDataFrame([(text,)], "j string")
    got = df.select(*(number_text(F.col("j"), key) for key in ("price", "name", "none", "absent"))).first()
    assert tuple(got) == ("12.50", "a", None, None)


def test_flattening_twice_changes_nothing(spark):
    """Letters with and without accents, each followed by up to two combining marks."""
    marks = ["", "\u0301", "\u0327", "\u0308"]
    texts = [letter + a + b + "x" for letter, a, b in itertools.product("EÊéçßÆøŁ\u0133º", marks, marks)]
    once = spark.createDataFrame([(text,) for text in texts], "t string").select("t", tx.flatten_key(F.col("t")).alias("once"))
    rows = once.select("t", "once", tx.flatten_key(F.col("once")).alias("twice")).collect()
    for row in rows:
        assert row.once == row.twice and row.once.isascii(), repr(row.t)


def test_numbers_keep_their_digits_at_any_depth(spark):
    kinds = {"text": 'a "1.50" \\ -3, {"x": 7}', "price": 12345678.9, "list": [1, -2.5e-7, "8", None, True, {"9": 0}], "é": "\u00e9" * 50}
    texts = [
        json.dumps(kinds), json.dumps(kinds, ensure_ascii=False, indent=1), '{"a": 12.50, "b": [1e3, -0.0]}', "7", "[]", '""', "{}", '{"a":"' + '\\\\ \\" 5 ' * 20_000 + '", "b": 5}',
    ]
    rows = spark.createDataFrame([(text,) for text in texts], "t string").select("t", quoted_numbers(F.col("t")).alias("q")).collect()
    for row in rows:
        assert json.loads(row.q) == json.loads(row.t, parse_int=str, parse_float=str)
