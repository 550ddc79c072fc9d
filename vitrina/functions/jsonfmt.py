"""JSON text for records whose keys must keep a given order.

``to_json`` of a struct keeps field order but cannot mix value shapes per row (for example a
specification list in one shop and an object in another). These helpers build each value's JSON
fragment as a column and join them in the wanted key order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(json_text: Column, key: str) -> Column:
    """The value of a top-level ``key`` as text; a number keeps the digits it was written with.

    ``get_json_object`` finds the value but rewrites a number (12.50 as 12.5), so its digits are
    taken from the key's number in the text that has the same value.
    """
    value = F.get_json_object(json_text, f"$.{key}")
    written = F.regexp_extract_all(json_text, F.lit(f'"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda digits: digits.try_cast("double") == value.try_cast("double"))
    return F.when(value.isNotNull(), F.coalesce(F.try_element_at(same, F.lit(1)), value))


def quoted_numbers(json_text: Column) -> Column:
    """JSON text with every number, at any depth, as a string of the digits it was written with.

    Each match begins where the last one ended and takes whole strings first, so digits inside a
    string stay as they are.
    """
    before = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    return F.regexp_replace(json_text, before + "(-?[0-9][0-9.eE+-]*+)", '$1"$2"')


def json_string(c: Column) -> Column:
    """A string value as JSON (quoted and escaped), or ``null``."""
    wrapped = F.to_json(F.array(c.cast("string")))
    return F.substring(wrapped, F.lit(2), F.char_length(wrapped) - 2)


def json_scalar(c: Column) -> Column:
    """A boolean or number as JSON, or ``null``."""
    return F.coalesce(c.cast("string"), F.lit("null"))


def json_array(c: Column) -> Column:
    """An array (of strings, structs or maps) as JSON, or ``null``."""
    return F.coalesce(F.to_json(c), F.lit("null"))


def json_object(pairs: list[tuple[str, Column]]) -> Column:
    """A JSON object of ``(key, fragment)`` pairs, keys in the given order."""
    parts = [F.concat(F.lit(json.dumps(k, ensure_ascii=False) + ":"), v) for k, v in pairs]
    return F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}"))
