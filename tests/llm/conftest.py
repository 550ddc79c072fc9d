"""Small tables for the corpus operations, with the rows that break careless code."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, shard int, score double, node string"
# Made-up words and texts.
WORDS = {"en": "the thing ending other that with nothing where".split(), "de": "der nicht einlich zukeit schung über verheit und".split()}


def sentence(seed: int, words: int, lang: str = "en") -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS[lang]) + pick.choice(["", "er", "ing", "s", "en"]) + str(pick.randrange(90)) for _ in range(words))


def rows() -> list[tuple]:
    texts = [None, "", "  \t\n", "one", "One ", "a b c", "### !!", "É\u0301 ß", "word " * 30_000, "x" * 50_000]
    base = sentence(1, 60)
    texts += [base, base, base.upper(), base.replace(" ", "\n\t"), base + " more words follow", *(sentence(i, 40, "de") for i in range(2, 30))]
    texts += [sentence(40, 12), sentence(40, 12) + " end"]
    # Other columns carry names that the operations use themselves.
    return [(i * 7, text, "de" if i > 14 else "en", "s" if i % 3 else None, 99, None, "x") for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)
