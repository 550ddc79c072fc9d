"""Mixing sources to target weights by repeating documents at random."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.joins import bounded_broadcast

# A Poisson count with a larger mean is the sum of several counts with at most this mean.
LARGEST_MEAN = 16.0


def _uniform(*parts: Column) -> Column:
    """A number in (0, 1) that depends on ``parts`` only."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12).cast("double") + 0.5) / float(1 << 52)


def source_sizes(docs: DataFrame) -> DataFrame:
    """UTF-8 bytes of text per ``source`` (null is a source of its own)."""
    return docs.groupBy("source").agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0))).cast("double").alias("size"))


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that grow with the size of a source to the power ``exponent``: ``source``, ``weight``."""
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def mix(docs: DataFrame, sizes: DataFrame, weights: DataFrame, total: float | None = None, seed: int = 0) -> DataFrame:
    """Repeat documents so that the sources' shares of text approach ``weights``, and shuffle them.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``sizes`` comes from ``source_sizes`` and
    ``weights`` holds ``source`` and a ``weight`` of any scale. The mix has ``total`` bytes on
    average, by default as many as ``docs``. Every document is repeated a Poisson-distributed
    number of times, whose mean is its source's wanted size over its present one; the number is
    read off the inverted distribution at a hash of ``doc_id`` and ``seed``, so a repeated run
    gives the same mix. Sources without a weight or without text are left out. Rows that repeat a
    ``doc_id`` are repeated alike. Returns all columns of ``docs`` in ``doc`` (a struct), ``copy``
    (from 0) and the source's mean ``rate``, in random order across the whole table.
    """
    wanted = sizes.join(weights.select(F.col("source").alias("_source"), "weight"), F.col("source").eqNullSafe(F.col("_source")))
    wanted = wanted.where("size > 0 and weight > 0")
    sums = wanted.agg(F.sum("weight").alias("weights"), F.sum("size").alias("bytes"))
    goal = F.lit(total).cast("double") if total is not None else F.col("bytes")
    rates = wanted.join(F.broadcast(sums)).select("_source", (F.col("weight") / F.col("weights") * goal / F.col("size")).alias("rate"))
    parts = F.ceil(F.col("rate") / LARGEST_MEAN).cast("int")
    mean = F.col("rate") / parts
    terms = F.sequence(F.lit(1), (mean + 12 * F.sqrt(mean) + 16).cast("int"))
    chances = F.aggregate(
        terms,
        F.struct(F.exp(-mean).alias("p"), F.array(F.exp(-mean)).alias("upto")),
        lambda done, k: F.struct((done.p * mean / k).alias("p"), F.concat(done.upto, F.array(F.element_at(done.upto, -1) + done.p * mean / k)).alias("upto")),
        lambda done: done.upto,
    )
    rates = bounded_broadcast(rates.select("_source", "rate", parts.alias("parts"), chances.alias("upto")))
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("parts")),
        F.lit(0),
        lambda count, part: count + F.size(F.filter("upto", lambda chance: chance < _uniform(F.col("doc.doc_id"), part, F.lit(seed)))),
    )
    return (
        docs.select(F.struct("*").alias("doc"))
        .join(rates, F.col("doc.source").eqNullSafe(F.col("_source")))
        .withColumn("count", drawn).where("count > 0")
        .select("doc", "rate", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy"))
        .withColumn("_place", F.xxhash64("doc.doc_id", "copy", F.lit(seed), F.lit("place")))
        .repartition("_place").sortWithinPartitions("_place")
        .select("doc", "copy", "rate")
    )
