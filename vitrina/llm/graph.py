"""Connected components of a table of links, by joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two columns ``a`` and ``b`` of one ordered type; self-links, repeats and nulls are
    ignored. Returns ``node`` and ``component``, one row per node with a link. Each round hangs
    every node's neighbours on the smallest of them, first the larger neighbours, then the smaller
    ones, until nothing changes; the number of rounds grows with the logarithm of the node count.
    A node with very many links is only ever aggregated or joined, never gathered.
    """
    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")).distinct(), "links")
    state = _summary(edges)
    while True:
        both = edges.union(edges.select("component", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least("node", F.min("near")).alias("low"))
        larger = both.join(least, "node").where("near > node").select(F.col("near").alias("node"), "low").distinct()
        least = larger.groupBy("node").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "node").select(F.when(F.col("low") == F.col("root"), F.col("node")).otherwise(F.col("low")).alias("node"), F.col("root").alias("component"))
        edges = written(smaller.where("node != component").distinct(), "links")
        previous, state = state, _summary(edges)
        if state == previous:
            return edges.union(edges.select("component", "component").distinct())


def _summary(edges: DataFrame) -> tuple:
    digest = F.xxhash64("node", "component")
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(digest), F.bit_xor(F.xxhash64(digest))).first())
