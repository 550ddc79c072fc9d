"""Category seeds and the listing pages they expand to."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Listing pages requested per seed: pages 1 to 99, with no early stop.
LISTING_PAGES = 99


def seed_catalog(seeds: DataFrame) -> DataFrame:
    """One row per distinct seed, values exactly as stored."""
    return seeds.select("shop", "seed_pos", "seed_url", "product_type", "page_suffix").distinct()


def page_fanout(seeds: DataFrame, pages: int = LISTING_PAGES) -> DataFrame:
    """Every seed's listing URLs: page 1 is the bare seed URL, page n appends the page suffix."""
    n = F.col("page_no")
    url = F.when(n == 1, F.col("seed_url")).otherwise(
        F.concat(F.col("seed_url"), F.replace(F.col("page_suffix"), F.lit("{n}"), n.cast("string")))
    )
    return (
        seed_catalog(seeds)
        .withColumn("page_no", F.explode(F.sequence(F.lit(1), F.lit(pages))))
        .select("shop", "seed_pos", "page_no", url.alias("url"), "seed_url", "product_type")
    )
