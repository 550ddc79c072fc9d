"""The operations of this package applied to whole tables, with production settings.

Each function takes a session and the folder of the tables and reads all rows and whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import decontamination, exact_dedup, jaccard, language, mixing, packing, quality, secrets, sharding
from vitrina.sources.tables import table_path

# Documents scored at least this good are kept.
GOOD = 0.3
BATCH_BYTES = "4m"


def documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents. From here on the session hands texts to Python a few megabytes at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return spark.read.parquet(table_path(base, "documents"))


def fold(count: int) -> Column:
    """Which of ``count`` parts a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % count


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return sharding.shard_documents(documents(spark, base))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learned from four fifths of the labelled ones."""
    docs, labels = documents(spark, base), spark.read.parquet(table_path(base, "labels"))
    model = quality.fit_quality(docs, labels.where(fold(5) != 0))
    scored = docs.select("doc_id", (fold(5) == 0).alias("held_out"), quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the one that stands for all with the same text."""
    return exact_dedup.exact_duplicates(documents(spark, base))


def mixed_sources(spark: SparkSession, base: str) -> DataFrame:
    """A shuffled mix of all sources, weighted by the square root of their size.

    ``copy`` and ``rate`` take the place of columns of those names that the documents may have.
    """
    docs = documents(spark, base).drop("copy", "rate")
    sizes = mixing.source_sizes(docs)
    return mixing.mix(docs, sizes, mixing.tempered_weights(sizes)).select("doc.*", "copy", "rate")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    docs = documents(spark, base)
    model = language.fit_languages(docs.where(fold(3) != 1), language.default_vocabulary())
    found = language.predicted_language(F.col("text"), model)
    return docs.select("doc_id", (fold(3) == 1).alias("held_out"), found.alias("found")).select("doc_id", "held_out", "found.*")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, base), packing.default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_copies(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by sharing four fifths of their five-word shingles."""
    return jaccard.near_duplicates(documents(spark, base))


def document_secrets(spark: SparkSession, base: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    found = documents(spark, base).select("doc_id", secrets.secret_spans(F.col("text"), secrets.default_vocabulary()).alias("spans"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("assign", "access", "hex")]
    known = F.filter("spans", lambda span: span["kind"] != "guess")
    return found.select("doc_id", *counts, F.sha2(joined(known), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def benchmark_overlaps(spark: SparkSession, base: str) -> DataFrame:
    """Words of every document that repeat ten successive words of a benchmark item, and the items met."""
    found = decontamination.find_overlaps(documents(spark, base), spark.read.parquet(table_path(base, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"])
    return found.select(
        "doc.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"),
    )
