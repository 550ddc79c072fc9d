"""The stages from documents to packed sequences on rows with missing and shared ids."""

from __future__ import annotations

import random

import corpus_pipeline


def sentence(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(f"word{pick.randrange(1000)}" for _ in range(words))


def test_rows_without_an_id_of_their_own_reach_packing(spark, tmp_path, monkeypatch):
    """Only copies are dropped, whatever the ids. The texts are made up."""
    monkeypatch.setattr(corpus_pipeline, "GOOD", 0.0)
    unnamed, shared, copied = ([sentence(start + i, 40) for i in range(12)] for start in (100, 200, 300))
    rows = [*((None, text) for text in unnamed), *((5, text) for text in shared), *((10 + i, text) for i, text in enumerate(copied))]
    rows += [*((None, text) for text in copied), (3, copied[0]), (3, copied[0]), (None, copied[1] + " end"), (None, unnamed[0])]
    spark.createDataFrame([(*row, "en", "s") for row in rows], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")

    results, docs = {}, corpus_pipeline.documents(spark, str(tmp_path))
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = corpus_pipeline.written(stage(spark, docs, str(tmp_path)), "test")
    want = [*((None, text) for text in unnamed), *((5, text) for text in shared), (3, copied[0]), *((10 + i, text) for i, text in enumerate(copied) if i)]
    exact = [(row.doc_id, row.text) for row in results["exact copies"].collect()]
    assert sorted(exact, key=str) == sorted([*want, (None, copied[1] + " end")], key=str)
    assert sorted(((row.doc_id, row.text) for row in results["near copies"].collect()), key=str) == sorted(want, key=str)
    drawn = {row.text for row in results["source mix"].where("doc_id is null").collect()}
    assert 0 < len(drawn) < len(unnamed) and drawn <= set(unnamed)
    assert results["packing"].where("doc_id is null").count() == results["source mix"].where("doc_id is null").count()
