"""Offers and shop headers from extracted pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.operators.profiles import HEADER_NAMES, bengala_payload, offer_columns

OFFER_COLUMNS = (
    "run_id", "shop", "url", "title", "list_price_text", "sale_price_text", "currency",
    "product_type", "brand_key", "model_key", "sold_out", "quantity",
)

CONTEXT_COLUMNS = (
    "run_id", "shop", "href", "capture_id", "seed_pos", "page_no", "card_pos", "product_type",
    "seed_url", "canonical_url", "resolved",
)


def evaluate_offers(detail: DataFrame) -> DataFrame:
    """Apply each shop's offer rules to its product pages (accepted and rejected together).

    ``url`` is the card's href as written on the listing page.
    """
    card_cols = [c for c in ("card_title", "card_image", "card_currency", "card_price1", "card_price2") if c in detail.columns]
    base = detail.select(*CONTEXT_COLUMNS, *card_cols, "fields")
    for c in ("card_title", "card_image", "card_currency", "card_price1", "card_price2"):
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    payload, payload_text = bengala_payload()
    base = base.withColumns({"payload": payload, "payload_text": payload_text})
    return base.select(*CONTEXT_COLUMNS, F.col("href").alias("url"), *offer_columns())


def accepted(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reject_reason").isNull())


def rejected(evaluated: DataFrame) -> DataFrame:
    return evaluated.where(F.col("reject_reason").isNotNull())


def _logo(shop: F.Column) -> F.Column:
    fields = F.col("fields")

    def first(name: str) -> F.Column:
        return F.try_element_at(F.coalesce(fields[name], F.array().cast("array<string>")), F.lit(1))

    href = first("logo_href")
    bengala = F.concat(F.substring(href, F.lit(1), F.greatest(F.char_length(href) - 1, F.lit(0))), first("logo_img"))
    return F.when(shop == "bengala", bengala).otherwise(first("logo"))


def shop_headers(pages: DataFrame) -> DataFrame:
    """One header per run and shop, from the captured seed page of the lowest seed position."""
    names = F.create_map(*[F.lit(x) for kv in HEADER_NAMES.items() for x in kv])
    seeds = pages.where(F.col("role") == "seed").select(
        "run_id", "shop", "seed_pos", "fetched_at", _logo(F.col("shop")).alias("logo")
    )
    first = seeds.groupBy("run_id", "shop").agg(
        F.min_by(F.struct("seed_pos", "logo", "fetched_at"), F.col("seed_pos")).alias("h")
    )
    return first.select(
        "run_id",
        "shop",
        F.col("h.seed_pos").alias("seed_pos"),
        F.element_at(names, F.col("shop")).alias("name"),
        F.col("h.logo").alias("logo"),
        F.date_format(F.col("h.fetched_at"), "yyyy-MM-dd HH:mm:ss").alias("last_update"),
    )
