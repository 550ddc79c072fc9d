"""Record quality checks of feed records: null fields, empty fields, the first-error cut, the
sampled offer and the per-shop gate.

A record is checked key by key in file order. A present but null value of a non-exempt key is an
ERROR that fails the record; an empty list or empty string of a non-exempt key is a WARNING.
Reporting stops after a record's first ERROR.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.sources.feeds import record_map

# Keys that may be null, compared ignoring case.
NULLABLE_KEYS = ("preciorebajado", "cantidad", "shortdesc")

ERROR = "ERROR"
WARNING = "WARNING"
PROCESSING_STATE = "NON_PROCESSED"


def record_entries(records: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key of each record (``key_pos`` from 1); a null record gives one row with 0.

    A record without keys gives none.
    """
    m = record_map(F.col("record"))
    filled = records.where(m.isNull() | (F.size(m) > 0))
    return filled.select(
        *keys, F.posexplode_outer(F.map_entries(m)).alias("kp", "kv")
    ).select(
        *keys,
        F.when(F.col("kp").isNull(), F.lit(0)).otherwise(F.col("kp") + 1).cast("int").alias("key_pos"),
        F.col("kv.key").alias("field"),
        F.col("kv.value").alias("value"),
    )


def value_kind(value: Column) -> Column:
    """JSON kind of a value: null, string, number, boolean, list or object."""
    s = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(F.is_variant_null(value), "null")
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s.startswith("ARRAY"), "list")
        .when(s.startswith("OBJECT"), "object")
        .otherwise("number")
    )


def findings(entries: DataFrame) -> DataFrame:
    """Findings of the record entries, with severity and the kind of emptiness."""
    exempt = F.lower(F.col("field")).isin(*NULLABLE_KEYS)
    json_text = F.to_json(F.col("value"))
    is_null_record = F.col("key_pos") == 0
    is_null = ~exempt & F.is_variant_null(F.col("value"))
    empty_list = ~exempt & (json_text == "[]")
    empty_text = ~exempt & (value_kind(F.col("value")) == "string") & (json_text == '""')
    return (
        entries.withColumn(
            "severity",
            F.when(is_null_record | is_null, F.lit(ERROR)).when(empty_list | empty_text, F.lit(WARNING)),
        )
        .withColumn("kind", F.when(empty_list, "list").when(empty_text, "text"))
        .where(F.col("severity").isNotNull())
        .drop("value")
    )


def first_error_cut(found: DataFrame, record_keys: list[str]) -> DataFrame:
    """Findings up to and including each record's first ERROR (all of them without one).

    The cut position is a per-record aggregate joined back on the record key, so no record's
    findings need to meet in one window.
    """
    cut = found.where(F.col("severity") == ERROR).groupBy(*record_keys).agg(F.min("key_pos").alias("cut"))
    return found.join(cut, record_keys, "left").where(
        F.col("cut").isNull() | (F.col("key_pos") <= F.col("cut"))
    ).drop("cut")


def message(field: Column, severity: Column, kind: Column) -> Column:
    """The issue text the loader logs for a finding."""
    return (
        F.when(severity == ERROR, F.concat(F.lit("La propiedad "), F.coalesce(field, F.lit("")), F.lit(" está nulificada")))
        .when(kind == "list", F.concat(F.lit("La propiedad "), field, F.lit(" está vacia")))
        .otherwise(F.concat(F.lit("El texto "), field, F.lit(" está vacio")))
    )


def issue_sequence(issues: DataFrame) -> DataFrame:
    """Number the kept findings of each feed in check order: header first, then the sample.

    The window is per feed and holds at most the keys of two records.
    """
    w = Window.partitionBy("path").orderBy(F.col("check_order"), F.col("key_pos"))
    return issues.withColumn("seq", F.row_number().over(w).cast("int"))
