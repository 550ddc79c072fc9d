"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.operators.joins import bounded_broadcast

# Hex digits of the digest that the join compares first.
SHORT_DIGEST = 8
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """What follows the first ``://`` up to the path, query or fragment, A-Z lower-cased; else empty."""
    found = F.coalesce(F.regexp_extract(url, _URL, 1), F.lit(""))
    return F.translate(found, string.ascii_uppercase, string.ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Find the rule that decides each URL.

    ``pages`` needs ``page_id`` and ``url``, ``rules`` holds ``host``, ``path`` and ``verdict``. A
    rule fits its host and all subdomains when the URL's path starts with the rule's. The longest
    fitting rule wins, then the one with the longer host, then ``block``. Each URL is expanded into
    the host suffixes and path prefixes that rules of this table can have; these meet the rules on
    a short piece of their digest, and the whole digest confirms the match. Returns one row per
    input row: ``page_id``, ``host``, ``path``, ``rule`` (null: none fits) and ``verdict``
    (``default`` without a rule). Null URLs and URLs without ``://`` have no host and fit no rule;
    rules without a host fit none.
    """
    rules = rules.where("host != ''").select(
        F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), F.col("verdict").alias("rule_verdict")
    ).distinct()
    slashed = F.col("rule_path").endswith("/")
    shape = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.max(F.when(slashed, F.size(F.split("rule_path", "/")) - 1)).alias("slashes"),
        F.collect_set(F.when(~slashed, F.length("rule_path"))).alias("lengths"),
    ).first()
    labels, folders = F.split("host", r"\."), F.split("path", "/")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(shape["labels"] or 1))), lambda n: F.array_join(F.slice(labels, F.size(labels) - n + 1, n), ".")
    )
    depth = F.least(F.size(folders) - 1, F.lit(shape["slashes"] or 0))
    prefixes = F.transform(
        F.when(depth > 0, F.sequence(F.lit(1), depth)).otherwise(F.array().cast("array<int>")), lambda n: F.concat(F.array_join(F.slice(folders, 1, n), "/"), F.lit("/"))
    )
    whole = [F.when(F.length("path") >= size, F.substring("path", 1, size)) for size in shape["lengths"]]
    prefixes = F.array_distinct(F.array_compact(F.concat(prefixes, F.array(*whole).cast("array<string>"))))
    expressions = F.flatten(F.transform(suffixes, lambda end: F.transform(prefixes, lambda start: F.concat(end, start))))

    rule = F.concat("rule_host", "rule_path")
    known = rules.select(
        rule.alias("rule"), "rule_verdict", F.sha2(rule, 256).alias("known"),
        F.struct(F.length(rule), F.length("rule_host"), F.col("rule_verdict") == "block").alias("weight"),
    ).withColumn("short", F.substring("known", 1, SHORT_DIGEST))
    row = ["page_id", "url", "copies"]
    urls = pages.groupBy("page_id", "url").agg(F.count(F.lit(1)).cast("int").alias("copies"))
    asked = urls.withColumns({"host": host(F.col("url")), "path": path(F.col("url"))}).select(*row, F.explode_outer(expressions).alias("expression"))
    asked = asked.withColumn("digest", F.sha2("expression", 256)).withColumn("short", F.substring("digest", 1, SHORT_DIGEST))
    fits = F.col("digest") == F.col("known")
    decided = asked.join(bounded_broadcast(known), "short", "left").groupBy(*row).agg(
        F.max_by(F.when(fits, F.struct("rule", "rule_verdict")), F.when(fits, F.col("weight"))).alias("best")
    )
    return decided.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"), "best.rule", F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )
