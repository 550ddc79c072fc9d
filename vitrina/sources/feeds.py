"""Staged shop feeds: one JSON array per file, header first, then one record per offer.

A feed body is read with ``from_json(body, "array<string>")``, which keeps every element's JSON
text with its keys in file order, and gives null for a body that is not a JSON array. Records are
then read as ``map<string, variant>``, which keeps key order, JSON nulls and value kinds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions import text as tx
from vitrina.operators.profiles import SHOPS

RECORD_MAP = "map<string,variant>"


def parse_feeds(feeds: DataFrame) -> DataFrame:
    """Feed files with their parsed element list (null when unreadable) and element count."""
    elements = F.from_json(F.col("body"), "array<string>")
    return feeds.select(
        "path", "run_id", "shop", "written_at",
        F.col("body").isNull().alias("body_null"),
        (F.col("body").isNotNull() & (tx.unicode_strip(F.col("body")) == "")).alias("body_blank"),
        elements.alias("elements"),
    ).withColumn("n_elements", F.when(F.col("elements").isNotNull(), F.size("elements")))


def record_map(record: Column) -> Column:
    """A record's keys and values in file order."""
    return F.from_json(record, RECORD_MAP)


def record_text(m: Column, key: str) -> Column:
    """A record value as text: strings as written, numbers as their decimal text, null for null."""
    return F.try_variant_get(m[key], "$", "string")


def sample_position(run_id: Column, n_elements: Column, seed: int) -> Column:
    """The sampled offer: the position >= 1 with the smallest md5 of ``'seed:run_id:pos'``."""
    positions = F.sequence(F.lit(1), F.greatest(n_elements - 1, F.lit(1)))
    keyed = F.transform(
        positions, lambda p: F.struct(F.md5(F.concat_ws(":", F.lit(str(seed)), run_id, p.cast("string"))).alias("h"), p.alias("p"))
    )
    return F.when(n_elements >= 2, F.array_min(keyed)["p"])


def with_checks(parsed: DataFrame, seed: int) -> DataFrame:
    """Add header fields, the sample position and the quarantine reason of every feed file."""
    header = F.try_element_at(F.col("elements"), F.lit(1))
    hmap = record_map(header)
    sample_pos = sample_position(F.col("run_id"), F.col("n_elements"), seed)
    out = parsed.select(
        "*",
        header.alias("header"),
        record_text(hmap, "name").alias("name"),
        record_text(hmap, "logo").alias("logo"),
        record_text(hmap, "lastUpdate").alias("last_update"),
        sample_pos.alias("sample_pos"),
    ).withColumn("sample", F.try_element_at(F.col("elements"), (F.col("sample_pos") + 1).cast("int")))
    reason = (
        F.when(F.col("body_null"), "missing")
        .when(F.col("body_blank"), "blank")
        .when(F.col("elements").isNull(), "malformed")
        .when(F.col("n_elements") == 1, "header_only")
        .when(F.col("header").isNull() | F.col("name").isNull(), "bad_header")
        .when(F.col("n_elements") < 2, "header_only")
        .when(F.col("sample").isNull(), "null_record")
    )
    return out.withColumn("reason", reason)


def feed_read(feeds: DataFrame) -> DataFrame:
    """One row per element of every readable feed: its position and JSON text."""
    parsed = parse_feeds(feeds).where(F.col("elements").isNotNull())
    return parsed.select(
        "path", "run_id", "shop", F.posexplode("elements").alias("pos", "record")
    ).withColumn("pos", F.col("pos").cast("int"))


def offer_records(feeds: DataFrame) -> DataFrame:
    """Offer elements (position 1 and up) of every readable feed, null elements included."""
    return feed_read(feeds).where(F.col("pos") >= 1)


def feed_split(feeds: DataFrame) -> DataFrame:
    """Header fields and offer count of every readable feed whose first element is an object."""
    parsed = parse_feeds(feeds).where(F.col("elements").isNotNull())
    header = F.try_element_at(F.col("elements"), F.lit(1))
    hmap = record_map(header)
    return parsed.where(hmap.isNotNull()).select(
        "path", "run_id",
        record_text(hmap, "name").alias("name"),
        record_text(hmap, "logo").alias("logo"),
        record_text(hmap, "lastUpdate").alias("last_update"),
        (F.col("n_elements") - 1).cast("bigint").alias("offers"),
    )


def feed_quarantine(feeds: DataFrame, manifests: DataFrame, seed: int = 0) -> DataFrame:
    """Feeds set aside, with the first reason that applies; expected feeds with no file are missing."""
    checked = with_checks(parse_feeds(feeds), seed)
    bad = checked.where(F.col("reason").isNotNull()).select("run_id", "shop", "path", "reason")
    return bad.unionByName(missing_feeds(feeds, manifests))


def missing_feeds(feeds: DataFrame, manifests: DataFrame) -> DataFrame:
    """Expected feeds without a file: the six shops for every manifest of source ``feeds``.

    They are generated per manifest row with ``explode``, not by joining runs to shops.
    """
    expected = (
        manifests.where(F.col("source") == "feeds")
        .select("run_id", F.explode(F.array(*[F.lit(s) for s in SHOPS])).alias("shop"))
        .distinct()
    )
    present = feeds.select("run_id", "shop").distinct()
    return expected.join(present, ["run_id", "shop"], "left_anti").select(
        "run_id", "shop", F.lit(None).cast("string").alias("path"), F.lit("missing").alias("reason")
    )
