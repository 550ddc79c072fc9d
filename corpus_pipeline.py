"""From raw documents to packed training sequences, stage by stage.

Each stage takes the session, the documents that the stage before it kept and the folder of the
tables, and returns a DataFrame with the columns of the documents; the last returns packed pieces.
Empty tables pass all stages; ties and repeated rows are settled by the number of the row.
The first stage numbers the rows in a column of its own: documents may lack a ``doc_id`` or share one, so the
stages that drop copies go by that number. Each stage's result has to be written before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm import exact_dedup, jaccard, mixing, packing, quality
from vitrina.llm.queries import GOOD, documents
from vitrina.llm.tables import written
from vitrina.sources.tables import table_path

# Columns of the pipeline's own; documents have none of these names.
ROW, GIVEN = "_pipeline_row", "_given_id"


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects, and number the others."""
    model = quality.fit_quality(documents(spark, sf_dir), spark.read.parquet(table_path(sf_dir, "labels")))
    return docs.where(quality.quality_score(F.col("text"), model) >= GOOD).withColumn(ROW, F.monotonically_increasing_id())


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    found = exact_dedup.exact_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    return exact_dedup.one_of_each(docs, found.select(F.col("doc_id").alias(ROW), F.col("keep_id").alias("group")), ROW)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    found = jaccard.near_duplicates(docs.select(F.col(ROW).alias("doc_id"), "text"))
    return exact_dedup.one_of_each(docs, found.select(F.col("doc_id").alias(ROW), F.col("component_id").alias("group")), ROW)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources weigh as the square root of their size, in random order."""
    sizes = mixing.source_sizes(docs)
    # Documents without an id are drawn one by one too, by their row number.
    drawn = docs.withColumns({GIVEN: F.col("doc_id"), "doc_id": F.coalesce("doc_id", -1 - F.col(ROW))})
    mixed = mixing.mix(drawn, sizes, mixing.tempered_weights(sizes)).select("doc.*")
    return mixed.withColumn("doc_id", F.col(GIVEN)).drop(GIVEN, ROW)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096 tokens."""
    return packing.pack(docs, packing.default_tokenizer())


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
