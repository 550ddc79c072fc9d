"""Exact duplicates: a persistent index of text digests that new documents are checked against."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.tables import small, written
from vitrina.session import job_dir


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space replaced by one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


class DigestIndex:
    """A table of the digests seen so far and the document that stands for each.

    The table is bucketed and sorted by digest, so a load shuffles only its own digests and meets
    the index bucket by bucket. ``path`` may hold an index of an earlier session; it then has to be
    opened with the same number of buckets. Closing the index leaves its files and forgets its table.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int) -> None:
        self.spark, self.name = spark, f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.name} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'"
        )

    def __enter__(self) -> DigestIndex:
        return self

    def __exit__(self, *_: object) -> None:
        self.spark.sql(f"DROP TABLE {self.name}")

    def table(self) -> DataFrame:
        return self.spark.table(self.name)

    def add(self, digests: DataFrame) -> None:
        """Append the digests (``doc_id``, ``digest``) that the index lacks, each with its smallest ``doc_id``."""
        arrived = digests.groupBy("digest").agg(F.min("doc_id").alias("keep_id"))
        known = self.table().select("digest").hint("merge")
        arrived.join(known, "digest", "left_anti").write.insertInto(self.name)


def digests(docs: DataFrame) -> DataFrame:
    """The SHA-256 of every document's normalised text: ``doc_id``, ``digest``."""
    return docs.select(F.col("doc_id").cast("long"), F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))


def exact_duplicates(docs: DataFrame, loads: int = 2, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Find equal texts among ``docs`` (``doc_id``, ``text``; other columns are ignored).

    The index takes the documents in ``loads`` loads, in order of ``doc_id``, so that the row
    with the smallest ``doc_id`` stays. With the ``path`` of an index that earlier documents filled (and
    its number of ``buckets``), texts that it knows keep the document it names. Returns one row per input row: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null, empty and blank
    texts are texts like others; rows that repeat a ``doc_id`` with one text are both marked kept. A
    row without ``doc_id`` stays only if no row of its text has one; ``keep_id`` is null then.
    """
    spark = docs.sparkSession
    seen = written(digests(docs), "digests")
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    low, high = seen.agg(*(F.coalesce(end("doc_id"), F.lit(0)) for end in (F.min, F.max))).first()
    edges = [low + (high + 1 - low) * part // loads for part in range(loads + 1)]
    place = F.coalesce("doc_id", F.lit(high))
    sizes = seen.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    with DigestIndex(spark, path or job_dir(spark, "digest_index", uuid.uuid4().hex), buckets) as index:
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            index.add(seen.where((place >= start) & (place < end)))
        groups = written(index.table().hint("merge").join(sizes, "digest"), "groups")
    return seen.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")
    )


def only(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The documents whose ``key`` is in ``ids``, each once, with all their columns.

    Rows without a key are left out. Texts stay where they are read: the keys that are left out or
    repeated are found first, and sent to all tasks when they are few.
    """
    found = docs.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    found = found.join(ids.select(key, F.lit(True).alias("wanted")).distinct(), key, "left")
    special = small(found.where(F.col(key).isNotNull() & (F.col("wanted").isNull() | (F.col("rows") > 1))))
    once = docs.where(F.col(key).isNotNull()).join(special.select(key), key, "left_anti").select(docs.columns)
    repeated = special.where("wanted and rows > 1").select(key)
    if repeated.isEmpty():
        return once
    return once.union(docs.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns))


def one_of_each(docs: DataFrame, groups: DataFrame, key: str) -> DataFrame:
    """One document of each group: that with the smallest ``doc_id``, or any if none has an id.

    ``groups`` gives the ``group`` of every ``key``, a column of ``docs`` without nulls or repeats.
    """
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id"), F.col(key).alias("row"))
    first = docs.select(key, "doc_id").join(groups, key).groupBy("group").agg(F.min(order).alias("first"))
    return only(docs, first.select(F.col("first.row").alias(key)), key)
