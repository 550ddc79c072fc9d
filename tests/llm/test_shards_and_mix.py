"""Shards and source mixes: sizes, links, shares and whole results."""

from __future__ import annotations

import zlib

from pyspark.sql import functions as F

from vitrina.llm import mixing, sharding


def test_shards_hold_everything_and_are_even(spark):
    # Made-up texts: one group of copies holds a third of all rows, others are pairs.
    texts = ["copy" * 9] * 200 + [f"pair {i // 2} " + "y" * (i % 40) * (i % 2 < 2) for i in range(0, 400)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(frame, 6).collect()
    assert sorted(row.doc_id for row in rows) == list(range(600))
    assert all((row.size, row.text_crc32) == (len(texts[row.doc_id]) + 8, zlib.crc32(texts[row.doc_id].encode())) for row in rows)
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(6)]
    assert max(sizes) - min(sizes) <= 100
    for shard in range(6):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))


def test_linked_items_move_together(spark):
    items = spark.createDataFrame([(i, 10, i // 3) for i in range(300)], "item long, size long, link long")
    shards = {row.item: row.shard for row in sharding.balanced_shards(items, 4).collect()}
    whole = sum(len({shards[3 * link + part] for part in range(3)}) == 1 for link in range(100))
    assert whole >= 80
    assert max(list(shards.values()).count(shard) for shard in range(4)) <= 77


def test_odd_documents_get_shards(docs, nothing):
    rows = sharding.shard_documents(docs, 3).collect()
    assert len(rows) == docs.count() and {row.shard for row in rows} <= {0, 1, 2}
    assert {row.size for row in rows if row.doc_id in (0, 7)} == {8}
    assert sharding.shard_documents(nothing).count() == 0


def test_repeated_rows_and_rows_without_an_id_get_one_place_each(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, "c"), (None, None)]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted(str(row.doc_id) for row in found) == ["1", "1", "1", "None", "None"]
    assert len({(row.shard, row.slot) for row in found}) == 5


def test_mix_approaches_the_weights(spark):
    frame = spark.range(6000).select(
        F.col("id").alias("doc_id"), F.lit("0123456789").alias("text"), F.when(F.col("id") % 10 > 0, F.lit("big")).alias("source"), F.lit(1).alias("copy")
    )
    weights = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix(frame, mixing.source_sizes(frame), weights, seed=3)
    rows = mixed.select("doc.doc_id", "doc.source", "copy", "rate").collect()
    shares = {source: sum(row.source == source for row in rows) for source in ("big", None)}
    assert abs(shares["big"] - 3000) < 250 and abs(shares[None] - 3000) < 250
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)
    counts = [sum(row.doc_id == key for row in rows) for key in range(0, 6000, 10)]
    mean = sum(counts) / len(counts)
    assert 4 < sum((n - mean) ** 2 for n in counts) / len(counts) < 6.2  # a Poisson variance equals its mean of 5
    assert [row.doc_id for row in rows] != sorted(row.doc_id for row in rows)


def test_large_rates_and_odd_documents(spark, docs, nothing):
    weights = spark.createDataFrame([("s", 1.0), ("absent", 5.0)], "source string, weight double")
    sizes = mixing.source_sizes(docs)
    bytes_of_s = sizes.where("source = 's'").first()["size"]
    mixed = mixing.mix(docs, sizes, weights, total=100 * bytes_of_s)
    per_doc = mixed.groupBy("doc.doc_id").count().collect()
    assert mixed.select("doc.*").columns == docs.columns
    assert len(per_doc) == docs.where("source = 's'").count() and all(50 < row["count"] < 150 for row in per_doc)
    assert mixing.mix(nothing, mixing.source_sizes(nothing), weights).count() == 0


def test_small_groups_of_equal_texts_stay_together(spark):
    """Made-up groups of 1 to 25 copies: hardly any group is cut, and sizes stay near equal."""
    texts = [f"{group} " * (5 + group % 60) for group in range(1500) for _ in range(1 + (group % 7 == 0) * (group % 25))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.shard_documents(docs, 8).collect()
    shards, sizes = {}, [0] * 8
    for row in rows:
        shards.setdefault(texts[row.doc_id], set()).add(row.shard)
        sizes[row.shard] += row.size
    groups = [shards[text] for text in shards if texts.count(text) > 1]
    assert len(groups) > 150 and sum(len(found) > 1 for found in groups) <= 0.02 * len(groups)
    assert max(sizes) <= 1.01 * min(sizes)
