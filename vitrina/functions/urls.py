"""URL rules as Column expressions: reference resolution, canonical form, host and path parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCHEME = r"^([A-Za-z][A-Za-z0-9+.\-]*):"


def url_scheme(c: Column) -> Column:
    return F.regexp_extract(c, _SCHEME, 1)


def url_authority(c: Column) -> Column:
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1)


def url_host(c: Column) -> Column:
    """Host part of an absolute URL (no user info or port)."""
    return F.regexp_extract(url_authority(c), r"^(?:[^@]*@)?([^:]*)", 1)


def url_path(c: Column) -> Column:
    """Path of an absolute URL with an authority."""
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^?#]*)", 1)


def url_path_query(c: Column) -> Column:
    """Path plus query (``?...``) of an absolute URL, without the fragment."""
    return F.regexp_extract(c, r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]*([^#]*)", 1)


def remove_dot_segments(path: Column) -> Column:
    """RFC 3986 section 5.2.4 on a path, as a fold over its ``/`` pieces."""
    parts = F.split(path, "/")
    n = F.size(parts)
    indexed = F.transform(parts, lambda p, i: F.struct(p.alias("seg"), (i == n - 1).alias("last")))

    def step(acc: Column, item: Column) -> Column:
        seg, last = item["seg"], item["last"]
        popped = F.when(F.size(acc) > 1, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        # A "." or ".." at the end leaves a trailing slash.
        dotted_end = F.when(last, F.array_append(popped, F.lit(""))).otherwise(popped)
        kept_end = F.when(last, F.array_append(acc, F.lit(""))).otherwise(acc)
        return (
            F.when(seg == ".", kept_end)
            .when(seg == "..", dotted_end)
            .otherwise(F.array_append(acc, seg))
        )

    first = F.element_at(parts, 1)
    rest = F.slice(indexed, 2, F.greatest(n - 1, F.lit(0)))
    start = F.when(first.isin(".", ".."), F.array().cast("array<string>")).otherwise(F.array(first))
    folded = F.aggregate(rest, start, step)
    return F.when(path.contains("."), F.array_join(folded, "/")).otherwise(path)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against the absolute ``base`` URL by RFC 3986 section 5.2.

    Absolute hrefs stay as written; ``//`` takes the base scheme; ``/`` the base authority;
    ``?`` and ``#`` keep the base path; other relative paths are merged with the base path and
    their dot segments removed. Nothing else (case, percent-encoding) is changed.
    """
    scheme = url_scheme(base)
    authority = url_authority(base)
    bpath = url_path(base)
    bquery = F.regexp_extract(base, r"^[^?#]*(\?[^#]*)?", 1)
    h_path = F.regexp_extract(href, r"^([^?#]*)", 1)
    h_tail = F.regexp_extract(href, r"^[^?#]*(.*)$", 1)
    h_query = F.regexp_extract(href, r"^[^?#]*(\?[^#]*)?", 1)
    origin = F.concat(scheme, F.lit("://"), authority)
    merged_dir = F.when(
        (authority != "") & (bpath == ""), F.lit("/")
    ).otherwise(F.regexp_extract(bpath, r"^(.*/)?", 1))
    relative = F.concat(origin, remove_dot_segments(F.concat(merged_dir, h_path)), h_tail)
    return (
        F.when(href.isNull(), F.lit(None).cast("string"))
        .when(href.rlike(_SCHEME), href)
        .when(href.startswith("//"), F.concat(scheme, F.lit(":"), href))
        .when(href.startswith("/"), F.concat(origin, remove_dot_segments(h_path), h_tail))
        .when(href == "", F.concat(origin, bpath, bquery))
        .when(href.startswith("?"), F.concat(origin, bpath, href))
        .when(href.startswith("#"), F.concat(origin, bpath, bquery, href))
        .when(h_path == "", F.concat(origin, bpath, F.when(h_query == "", bquery).otherwise(F.lit("")), h_tail))
        .otherwise(relative)
    )


def canonical_url(c: Column) -> Column:
    """The URL without its fragment and with its query parameters sorted; otherwise exact."""
    no_frag = F.regexp_extract(c, r"^([^#]*)", 1)
    head = F.regexp_extract(no_frag, r"^([^?]*)", 1)
    query = F.regexp_extract(no_frag, r"^[^?]*\?(.*)$", 1)
    params = F.array_sort(F.split(query, "&"))
    return F.when(c.isNull(), F.lit(None).cast("string")).when(
        no_frag.contains("?"), F.concat(head, F.lit("?"), F.array_join(params, "&"))
    ).otherwise(head)
