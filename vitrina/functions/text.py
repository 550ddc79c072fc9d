"""Text rules for keys, descriptions and prices, as native Column expressions.

All functions take and return :class:`pyspark.sql.Column` and run inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words every shop drops before building brand and model keys.
BASE_STOP_WORDS = ("cachimba", "shisha")

# Unicode white space, as Python's str.split() and str.strip() see it.
_WS = r"(?U)\s+"


def _latin_fold_tables() -> tuple[str, str, dict[str, str]]:
    """One-to-one and expanding maps from accented Latin letters to ASCII.

    Built from Unicode decomposition over the Latin blocks up to Latin Extended Additional, plus the
    letters that have no decomposition but a conventional ASCII spelling.
    """
    src, dst = [], []
    expand = {
        "Æ": "AE", "æ": "ae", "Œ": "OE", "œ": "oe", "ß": "ss", "ẞ": "SS",
        "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ð": "D", "ð": "d",
        "Ł": "L", "ł": "l", "Þ": "TH", "þ": "th", "Ħ": "H", "ħ": "h", "ı": "i",
    }
    for cp in (*range(0xAA, 0x250), *range(0x1E00, 0x1F00)):
        ch = chr(cp)
        if ch in expand or not unicodedata.category(ch).startswith("L"):
            continue
        base = "".join(c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c))
        if base == ch or not base or not base.isascii():
            continue
        if len(base) == 1:
            src.append(ch)
            dst.append(base)
        else:
            expand[ch] = base
    singles = {k: v for k, v in expand.items() if len(v) == 1}
    for k, v in singles.items():
        src.append(k)
        dst.append(v)
    multi = {k: v for k, v in expand.items() if len(v) > 1}
    return "".join(src), "".join(dst), multi


_FOLD_SRC, _FOLD_DST, _FOLD_MULTI = _latin_fold_tables()


def ascii_fold(c: Column) -> Column:
    """Transliterate Latin letters with diacritics and ligatures to ASCII; other characters stay.

    A diacritic may also be a combining mark after its letter, or both.
    """
    out = c
    for ch, rep in _FOLD_MULTI.items():
        out = F.replace(out, F.lit(ch), F.lit(rep))
    return F.regexp_replace(F.translate(out, _FOLD_SRC, _FOLD_DST), r"(?<=[A-Za-z])\p{Mn}+", "")


def _marked_letters() -> tuple[str, str]:
    """Characters that Unicode takes apart into one character and combining marks, and that character."""
    apart = {chr(code): unicodedata.normalize("NFD", chr(code)) for code in range(0xC0, 0xAC00)}
    bare = {char: parts[0] for char, parts in apart.items() if len(parts) > 1 and all(unicodedata.category(mark)[0] == "M" for mark in parts[1:])}
    return "".join(bare), "".join(bare.values())


_MARKED, _BARE = _marked_letters()


def remove_marks(c: Column) -> Column:
    """The text without accents and other combining marks, in any script."""
    return F.regexp_replace(F.translate(c, _MARKED, _BARE), r"\p{M}+", "")


def unicode_strip(c: Column) -> Column:
    """Remove Unicode white space at both ends (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def remove_words(c: Column, stop_words: Column) -> Column:
    """Lower-case, split on white space, drop tokens equal to a stop word, rejoin with single spaces.

    ``stop_words`` is an array column; null entries are ignored. Null input gives ``''``.
    Repeated words stay, and a stop word inside a longer token stays.
    """
    stops = F.array_compact(F.transform(stop_words, lambda w: F.lower(w)))
    tokens = F.filter(F.split(F.lower(c), _WS), lambda t: t != F.lit(""))
    kept = F.filter(tokens, lambda t: ~F.array_contains(stops, t))
    return F.coalesce(F.array_join(kept, " "), F.lit(""))


def flatten_key(c: Column) -> Column:
    """Upper-case, delete ``.``, ``,``, ``-`` and spaces, strip, then transliterate to ASCII.

    Some letters have no upper case until they are transliterated (``º`` gives ``o``), so the key is
    upper-cased once more at the end; flattening a key again changes nothing.
    """
    removed = F.regexp_replace(F.upper(c), r"[., \-]", "")
    return F.coalesce(F.upper(ascii_fold(unicode_strip(removed))), F.lit(""))


def normalised_key(c: Column, stop_words: Column) -> Column:
    """The brand and model key rule: ``flatten_key(remove_words(text, stop_words))``."""
    return flatten_key(remove_words(c, stop_words))


def stop_list(*words: Column | str) -> Column:
    """An array column of stop words: the base words plus the given columns or literals."""
    items = [F.lit(w) for w in BASE_STOP_WORDS]
    items += [w if isinstance(w, Column) else F.lit(w) for w in words]
    return F.array(*items)


def strip_tags(c: Column) -> Column:
    """Delete every shortest ``<...>`` span on one line; entities and everything else stay."""
    return F.regexp_replace(c, r"(?d)<.*?>", "")


def drop_last_char(c: Column) -> Column:
    """The text without its last character (``''`` stays ``''``)."""
    return F.substring(c, F.lit(1), F.greatest(F.char_length(c) - 1, F.lit(0)))


def last_char(c: Column) -> Column:
    """The last character, or null for null or empty text."""
    return F.when(F.char_length(c) > 0, F.substring(c, -1, 1))


def space_token(c: Column, index_from_end: int) -> Column:
    """Token counted from the end after splitting on single spaces; null when there are too few."""
    return F.try_element_at(F.split(c, " "), F.lit(-index_from_end))


def image_resize_url(c: Column) -> Column:
    """Rewrite each ``<W>x<H>`` size token and the word characters after it to ``1050x1200``."""
    return F.regexp_replace(c, r"(?U)((0|[1-9][0-9]*)x(0|[1-9][0-9]*))\w+", "1050x1200")


def url_segment(c: Column, index_from_end: int) -> Column:
    """Piece of ``c`` split on ``/`` counted from the end (1 is the last); null when too few."""
    return F.try_element_at(F.split(c, "/"), F.lit(-index_from_end))


def segment_after(c: Column, marker: str) -> Column:
    """Piece right after the first piece equal to ``marker``; null when absent or last."""
    parts = F.split(c, "/")
    pos = F.nullif(F.array_position(parts, F.lit(marker)), F.lit(0))
    return F.try_element_at(parts, (pos + 1).cast("int"))


def parse_amount(c: Column) -> Column:
    """Typed price from price text with comma or dot decimals.

    Spaces, NBSP and currency symbols are dropped. With both ``.`` and ``,`` present, the last one
    is the decimal mark and the other groups thousands; a lone ``,`` or ``.`` is the decimal mark.
    Anything else that does not parse gives null.
    """
    cleaned = F.regexp_replace(c, r"(?U)[\s \p{Sc}]", "")
    last_dot = F.locate(".", F.reverse(cleaned))
    last_comma = F.locate(",", F.reverse(cleaned))
    both = (last_dot > 0) & (last_comma > 0)
    dot_is_decimal = both & (last_dot < last_comma)
    comma_is_decimal = both & (last_comma < last_dot)
    normal = (
        F.when(dot_is_decimal, F.regexp_replace(cleaned, ",", ""))
        .when(comma_is_decimal, F.regexp_replace(F.regexp_replace(cleaned, r"\.", ""), ",", "."))
        .otherwise(F.regexp_replace(cleaned, ",", "."))
    )
    valid = normal.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$")
    return F.when(valid, normal.try_cast("decimal(12,2)"))
