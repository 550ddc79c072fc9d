"""The quality classifier and the language models on held-out and odd texts."""

from __future__ import annotations

import itertools
import random
import math
import os
import re
import timeit

import numpy as np
from pyspark.sql import functions as F

from vitrina.llm import language, quality


def test_trees_learn_and_walk_alike():
    pick = np.random.default_rng(1)
    table = pick.normal(size=(3000, 5))
    labels = ((table[:, 0] > 0.3) ^ (table[:, 2] > 0)).astype(float)
    model = quality.fit_trees(table[:2000], labels[:2000])
    scores = model.scores(table[2000:])
    assert ((scores > 0.5) == labels[2000:]).mean() > 0.95

    def walked(row):
        total = model.base
        for features, cuts, leaves in zip(model.features, model.cuts, model.leaves, strict=True):
            node = 0
            while node < len(features):
                node = 2 * node + 1 + int(row[features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + math.exp(-total))

    assert np.allclose(scores[:50], [walked(row) for row in table[2000:2050]])


def test_quality_of_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(os.path.join(data_root, "sf0.01", f"{name}.parquet")) for name in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    model = quality.fit_quality(docs, labels.where(~held))
    rows = docs.join(labels.where(held), "doc_id").select("quality", quality.quality_score(F.col("text"), model).alias("score")).collect()
    assert sum((row.score >= 0.3) == (row.quality == 1) for row in rows) >= 0.95 * len(rows)


def test_quality_without_labels_and_of_odd_texts(docs, nothing):
    model = quality.fit_quality(docs, nothing.select("doc_id", F.lit(None).cast("int").alias("quality")))
    rows = docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert all(0 <= row.s <= 1 for row in rows)


def test_forward_sums_all_segmentations():
    pieces = ["^", "^a", "a", "b", "ab", "^ab", "ba"]
    chances = np.random.default_rng(0).random((len(pieces) + 1, 2))
    table = language.PieceTable(pieces)
    for word in ("a", "ab", "abab", "abxba"):
        want, marked = np.zeros(2), "^" + word
        for cuts in itertools.product([0, 1], repeat=len(word)):
            edges = [0, *(i + 1 for i, cut in enumerate(cuts) if cut), len(marked)]
            parts = [marked[a:b] for a, b in itertools.pairwise(edges)]
            if all(part in pieces or part == "x" for part in parts):
                want += np.prod([chances[pieces.index(part) if part in pieces else -1] for part in parts], axis=0)
        got = language.forward(language.lattice(["b", word], table), chances)[1][1]
        assert np.allclose(got, want * language.SCALE ** len(marked))


def test_long_unbroken_runs_are_learned_and_scored():
    """Scripts without spaces give words of hundreds of characters. The texts are made up."""
    run, other = ("".join(chr(start + i * 7 % 400) for i in range(200)) for start in (0x4E00, 0x6E00))
    pieces = ["^", *"abcdefgh", "^ab", "^ef", *run[:40]]
    counts = {"aa": {"abcd": 50, "ab": 20}, "ee": {"efgh": 50, "ef": 20}, "zh": {run: 3, run[:90]: 2}}
    model = language.fit_pieces(counts, pieces)
    assert np.isfinite(model.chances).all() and np.allclose(model.chances.sum(axis=0), 1)
    assert np.isfinite(model.word_scores([run, other, other[:60], "ab"])).all()
    latin = language.fit_pieces({name: counts[name] for name in ("aa", "ee")}, pieces)
    texts = [f"{run} efgh efgh ef", f"{run} abcd ab", run, "efgh", other * 3 + " ef efgh"]
    found = language.judged(texts, latin)
    assert [found[i][0] for i in (0, 1, 3, 4)] == ["ee", "aa", "ee", "ee"] and all(0 < score <= 1 for _, score in found)
    assert language.judged([run], model)[0][0] == "zh"


def test_long_pieces_and_the_ends_of_long_words_count():
    pieces = language.read_pieces(language.default_vocabulary())
    longest = max(pieces, key=len)
    assert len(longest) > 12
    assert pieces.index(longest) in language.lattice([longest.removeprefix("^")], language.PieceTable(pieces)).piece
    model = language.fit_pieces({"aa": {"a" * 200 + "b" * 200: 1}}, ["a", "b"])
    assert np.allclose(model.chances[0], model.chances[1])


def test_very_long_words_are_scored_whole():
    """Against a plain forward pass in logarithms, with pieces that cross the edges of blocks."""
    pieces = ["^", "^ab", "a", "b", "ab", "bab", "aabba"]
    chances = np.random.default_rng(1).random((len(pieces) + 1, 2)) / 20
    model = language.PieceModel(["x", "y"], language.PieceTable(pieces), chances)
    pick = random.Random(2)
    for length in (500, language.BLOCK - 1, language.BLOCK, language.BLOCK + 1, 3 * language.BLOCK + 5):
        word = "".join(pick.choice("aab") for _ in range(length))
        marked, best = "^" + word, np.full((length + 2, 2), -np.inf)
        best[0] = 0
        for end in range(1, length + 2):
            for piece, chance in zip(pieces, chances, strict=False):
                if marked.endswith(piece, 0, end):
                    best[end] = np.logaddexp(best[end], best[end - len(piece)] + np.log(chance * language.SCALE ** len(piece)))
        assert np.allclose(model.word_scores(["ab", word, "b"])[1], best[-1]), length


def test_numbers_are_no_letters():
    model = language.fit_pieces({"aa": {"ab": 3}, "bb": {"b": 3}}, ["a", "b"])
    assert [name for name, _ in language.judged(["½ ² ① Ⅷ 12 _ ?", "½a", "一"], model)] == ["und", "aa", language.judged(["一"], model)[0][0]]
    assert language.judged(["一"], model)[0][0] != "und"


def test_letters_are_found_as_fast_as_plain_words():
    text = "Ein Satz über 12 Dinge, ½a²b_c und 一二 ⅧⅨ.\n" * 5000
    assert language.letter_words(text) == language.WORDS.findall(text)
    plain = "Ein Satz über zwölf Dinge, c und noch etwas.\n" * 5000

    def seconds(find):
        return min(timeit.repeat(lambda: find(plain), number=1, repeat=5))

    assert seconds(language.letter_words) < 4 * seconds(re.compile(r"\w+").findall)


def test_languages_of_all_documents(docs, nothing):
    vocabulary = language.default_vocabulary()
    known = language.fit_languages(docs.where("doc_id % 2 = 0"), vocabulary)
    found = docs.select("doc_id", "lang", language.predicted_language(F.col("text"), known).alias("found"))
    rows = {row.doc_id: row for row in found.collect()}
    assert {key for key, row in rows.items() if row.found.lang_pred == "und"} == {0, 7, 14, 42}
    assert all(row.found.lang_pred == "de" for key, row in rows.items() if 105 <= key < 300 and row.lang == "de" and key % 2)
    assert all(0 <= row.found.score <= 1 for row in rows.values())
    none = language.fit_languages(nothing, vocabulary)
    assert {row.found.lang_pred for row in docs.select(language.predicted_language(F.col("text"), none).alias("found")).collect()} == {"und"}
