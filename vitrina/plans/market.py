"""The market over all shops: how prices move from month to month."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans.crawl import typed_prices
from vitrina.plans.products import gated_offers

INDEX_SCHEMA = "product_type string, month date, offers bigint, price_index double"


def price_index(spark: SparkSession, base: str) -> DataFrame:
    """Monthly price level of each product type, 100 in its first month, comparing like with like."""
    offers = gated_offers(spark, base)
    list_price, sale_price = typed_prices(F.col("list_price_text"), F.col("sale_price_text"))
    return monthly_index(offers.select(
        "product_type", "shop", F.col("canonical_url").alias("url"), F.to_date(F.trunc("seen_at", "month")).alias("month"),
        F.coalesce(sale_price, list_price).alias("price"),
    ))


def monthly_index(prices: DataFrame) -> DataFrame:
    """Fit a level per offer and per month to the logarithms of ``prices`` by least squares.

    An offer's own level is the mean of what its months leave over, so it drops out and only
    equations between months remain. Spark sums those over all offers; what is solved per product
    type has one row per pair of months, however many offers there are. Months that no offer links
    to the first, directly or through others, have no index. Prices of 0 or less, or without a
    product type or month, don't count.
    """
    offer = ["product_type", "shop", "url"]
    monthly = prices.where("price > 0 and product_type is not null and month is not null").groupBy(*offer, "month").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.ln(F.col("price").cast("double"))).alias("total")
    )
    months = monthly.groupBy(*offer).agg(
        F.collect_list(F.struct("month", "n", "total")).alias("months"), F.sum("n").alias("n"), F.sum("total").alias("total")
    )
    # What a month's prices exceed the offer's mean by, and how strongly the offer ties the month to others.
    each = months.select("product_type", "months", F.col("n").alias("all_n"), (F.col("total") / F.col("n")).alias("mean"), F.explode("months").alias("one"))
    terms = each.select(
        "product_type", F.col("one.month").alias("month"), (F.col("one.total") - F.col("one.n") * F.col("mean")).alias("excess"),
        F.explode(F.transform("months", lambda other: F.struct(
            other["month"].alias("other"), (F.col("one.n") * other["n"] / F.col("all_n")).alias("tie")
        ))).alias("tied"),
    ).select("product_type", "month", "excess", "tied.*")
    equations = terms.groupBy("product_type", "month", "other").agg(
        F.sum("tie").alias("tie"), F.sum("excess").alias("excess"), F.count(F.lit(1)).alias("offers")
    )
    # Sent by value, so workers need no copy of the package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return equations.groupBy("product_type").applyInPandas(_solve, INDEX_SCHEMA)


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    """Month levels of one product type from its summed equations."""
    own = equations[equations["month"] == equations["other"]].sort_values("month")
    place = {month: at for at, month in enumerate(own["month"])}
    ties = np.zeros((len(place), len(place)))
    ties[equations["month"].map(place), equations["other"].map(place)] = equations["tie"]
    np.fill_diagonal(ties, 0)
    linked = np.zeros(len(place), dtype=bool)
    linked[0] = True
    while (reached := linked | (ties[linked] > 0).any(axis=0)).sum() > linked.sum():
        linked = reached
    rest = np.flatnonzero(linked)[1:]
    levels = np.where(linked, 0.0, np.nan)
    system = np.diag(ties.sum(axis=1)) - ties
    levels[rest] = np.linalg.solve(system[np.ix_(rest, rest)], own["excess"].to_numpy()[rest])
    return pd.DataFrame({
        "product_type": own["product_type"], "month": own["month"], "offers": own["offers"], "price_index": 100 * np.exp(levels),
    })
