"""The crawl frontier over captured pages: which pages a run has, what its listings link to, and
how each product link reaches its page.

The plan, per run:

1. ``captured_pages``: every status-200 capture gets the role of its URL (seed, listing or product
   page) from a broadcast join with the seeds' listing URLs, a table sized by configuration, not by
   data.
2. ``run_pages``: the page a run uses for a URL is the latest status-200 capture of that URL (ties:
   larger capture id). It is chosen from ids, URLs and times alone.
3. Listing pages give product links or cards; ``request_dedup`` keeps the first card per canonical
   URL; ``card_detail_join`` finds the product page of each card by id.

Fields come from the page store, and only for the pages a step reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.urls import canonical_url, resolve_url, url_host, url_path_query
from vitrina.operators.joins import bounded_broadcast
from vitrina.operators.page_store import PageStore
from vitrina.operators.profiles import CARD_SHOPS, LINK_SHOPS, SHOPS
from vitrina.session import stage
from vitrina.sources.captures import REDIRECT_STATUSES, latest_order
from vitrina.sources.seeds import page_fanout

PAGE_COLUMNS = (
    "run_id", "url_key", "url", "shop", "capture_id", "fetched_at", "role",
    "seed_pos", "page_no", "seed_url", "product_type",
)


def listing_urls(seeds: DataFrame) -> DataFrame:
    """Listing URLs of all seeds, marked for broadcast after a size check."""
    return bounded_broadcast(page_fanout(seeds))


def captured_pages(captures: DataFrame, seeds: DataFrame) -> DataFrame:
    """Status-200 captures with the role of their URL, one row per capture row (copies included).

    ``html`` stays if ``captures`` has it. A capture without a body is still the page of its URL.
    """
    fanout = listing_urls(seeds).select(
        F.col("shop").alias("f_shop"), F.col("url").alias("f_url"),
        "seed_pos", "page_no", "seed_url", "product_type",
    )
    ok = captures.where(F.col("status") == 200)
    ok = ok.withColumn("url_key", canonical_url(F.col("url")))
    joined = ok.join(fanout, (ok.shop == fanout.f_shop) & (ok.url_key == fanout.f_url), "left")
    role = F.when(F.col("page_no") == 1, "seed").when(F.col("page_no") > 1, "listing").otherwise("product")
    return joined.withColumn("role", role).select(*PAGE_COLUMNS, *(name for name in captures.columns if name == "html"))


def extracted_pages(captures: DataFrame, seeds: DataFrame) -> DataFrame:
    """Fields of every status-200 capture, one row per capture row (copies included)."""
    captured = captured_pages(captures, seeds)
    return PageStore(captured).with_fields(captured.drop("html"))


# Keys of the page choice. A URL belongs to one shop and its role follows from the URL, so
# ``shop`` and ``role`` do not split a URL's captures.
PAGE_KEYS = ("run_id", "shop", "role", "url_key")


def choose_pages(captured: DataFrame) -> DataFrame:
    """The page a run uses per URL: the latest status-200 capture, ties to the larger id."""
    cols = [c for c in captured.columns if c not in PAGE_KEYS]
    chosen = captured.groupBy(*PAGE_KEYS).agg(F.max_by(F.struct(*cols), latest_order()).alias("p"))
    return chosen.select(*PAGE_KEYS, "p.*")


def crawl_runs(pages: DataFrame) -> DataFrame:
    """Runs that have a page for some seed URL."""
    return pages.where(F.col("role") == "seed").select("run_id").distinct()


def seed_page_runs(captures: DataFrame, seeds: DataFrame) -> DataFrame:
    """Runs with a status-200 capture of some seed URL, found from capture metadata alone.

    Only ``run_id``, ``shop``, ``url`` and ``status`` are read, so the page bodies are not scanned.
    The result has one row per crawl run.
    """
    seed_urls = bounded_broadcast(seeds.select("shop", F.col("seed_url").alias("url_key")).distinct())
    ok = captures.where(F.col("status") == 200).select(
        "run_id", "shop", canonical_url(F.col("url")).alias("url_key")
    )
    return ok.join(seed_urls, ["shop", "url_key"], "left_semi").select("run_id").distinct()


def run_pages(captures: DataFrame, seeds: DataFrame) -> DataFrame:
    """Chosen pages of the crawl runs, without their bodies or fields.

    Captures of runs without a seed page (a product refresh, say) are dropped first, through a
    broadcast of the run list, which is staged once and whose size is checked.
    """
    runs = bounded_broadcast(stage(seed_page_runs(captures, seeds)))
    kept = captures.drop("html").join(runs, "run_id", "left_semi")
    return choose_pages(captured_pages(kept, seeds))


def type_of_listing(shop: F.Column, product_type: F.Column) -> F.Column:
    """The seed's product type; a listing of no known seed is ``otros`` for zulo, else null."""
    return F.coalesce(product_type, F.when(shop == "zulo", F.lit("otros")))


def type_lookup(pages: DataFrame) -> DataFrame:
    listing = pages.where(F.col("role").isin("seed", "listing"))
    return listing.select(
        "run_id", "url", "shop", type_of_listing(F.col("shop"), F.col("product_type")).alias("product_type")
    )


def listing_link_rows(pages: DataFrame, distinct: bool = True) -> DataFrame:
    """Product links of the link-only shops' listing pages.

    With ``distinct``, each href appears once per page and ``card_pos`` is the position of its
    first occurrence.
    """
    listing = pages.where(F.col("role").isin("seed", "listing") & F.col("shop").isin(*LINK_SHOPS))
    links = F.coalesce(F.col("fields")["links"], F.array().cast("array<string>"))
    if distinct:
        entries = F.transform(
            F.array_distinct(links), lambda h: F.struct(F.array_position(links, h).cast("int").alias("pos"), h.alias("href"))
        )
    else:
        entries = F.transform(links, lambda h, i: F.struct((i + 1).alias("pos"), h.alias("href")))
    return listing.select(
        "run_id", "shop", "seed_pos", "page_no", F.col("url").alias("listing_url"), "seed_url",
        type_of_listing(F.col("shop"), F.col("product_type")).alias("product_type"),
        F.explode(entries).alias("e"),
    ).select(
        "run_id", "shop", "seed_pos", "page_no", F.col("e.pos").alias("card_pos"), F.col("e.href").alias("href"),
        "listing_url", "seed_url", "product_type",
    ).where(F.col("href").isNotNull())


CARD_FIELDS = ("card_href", "card_image", "card_title", "card_currency", "card_price1", "card_price2")


def listing_card_rows(pages: DataFrame) -> DataFrame:
    """One row per product card of the card shops' listing pages, with the card's own fields."""
    listing = pages.where(F.col("role").isin("seed", "listing") & F.col("shop").isin(*CARD_SHOPS))
    href = F.coalesce(F.col("fields")["card_href"], F.array().cast("array<string>"))
    def card(name: str, i: F.Column) -> F.Column:
        return F.try_element_at(F.col("fields")[name], i + 1).alias(name)
    cards = F.transform(href, lambda h, i: F.struct((i + 1).alias("card_pos"), *[card(n, i) for n in CARD_FIELDS]))
    rows = listing.select(
        "run_id", "shop", "seed_pos", "page_no", F.col("url").alias("listing_url"), "seed_url",
        type_of_listing(F.col("shop"), F.col("product_type")).alias("product_type"),
        F.explode(cards).alias("c"),
    ).select("*", "c.*").drop("c")
    keep = F.col("card_href").isNotNull() & ((F.col("shop") != "tgs") | F.col("card_price1").isNotNull())
    return rows.where(keep).withColumnRenamed("card_href", "href")


def listing_entries(pages: DataFrame) -> DataFrame:
    """Links and cards of all shops together, with resolved and canonical URLs."""
    links = listing_link_rows(pages)
    cards = listing_card_rows(pages)
    both = links.unionByName(cards, allowMissingColumns=True)
    resolved = resolve_url(F.col("listing_url"), F.col("href"))
    return both.withColumn("resolved", resolved).withColumn("canonical_url", canonical_url(F.col("resolved")))


def request_dedup(entries: DataFrame) -> DataFrame:
    """One card per run and canonical URL: the first by seed, page and card position."""
    order = F.struct("seed_pos", "page_no", "card_pos")
    keep = [c for c in entries.columns if c not in ("run_id", "canonical_url")]
    return (
        entries.groupBy("run_id", "canonical_url")
        .agg(F.min_by(F.struct(*keep), order).alias("c"))
        .select("run_id", "canonical_url", "c.*")
    )


def product_pages(pages: DataFrame) -> DataFrame:
    return pages.where(F.col("role") == "product")


def card_detail_join(cards: DataFrame, pages: DataFrame) -> DataFrame:
    """Each first card with its product page; cards without a page give no row."""
    products = product_pages(pages).select(
        "run_id", F.col("url_key").alias("canonical_url"), "capture_id", F.col("url").alias("page_url"),
        "fetched_at", "role", *(name for name in pages.columns if name == "fields"),
    )
    return cards.join(products, ["run_id", "canonical_url"], "inner")


def wanted_listing_urls(pages: DataFrame, seeds: DataFrame) -> DataFrame:
    """Listing URLs a run wants: all 99 pages of every seed, also where the seed itself redirects.

    Every crawl run is spread over the shops and meets their seeds on the shop.
    """
    runs = crawl_runs(pages).select("run_id", F.explode(F.array(*map(F.lit, SHOPS))).alias("shop"))
    fanout = listing_urls(seeds).select("shop", "seed_pos", "page_no", "url")
    return runs.join(fanout, "shop", "inner")


def frontier_pages(pages: DataFrame, seeds: DataFrame, cards: DataFrame) -> DataFrame:
    """Every wanted URL of a run (listing pages and first cards) with its page, if captured."""
    wanted_listing = wanted_listing_urls(pages, seeds).select("run_id", "url", canonical_url(F.col("url")).alias("key"))
    wanted_cards = cards.select("run_id", F.col("canonical_url").alias("url"), F.col("canonical_url").alias("key"))
    wanted = wanted_listing.unionByName(wanted_cards).dropDuplicates(["run_id", "url"])
    found = pages.select("run_id", F.col("url_key").alias("key"), "capture_id")
    return (
        wanted.join(found, ["run_id", "key"], "left")
        .select("run_id", "url", F.col("capture_id").isNotNull().alias("captured"), "capture_id")
    )


def status_filter(captures: DataFrame, seeds: DataFrame) -> DataFrame:
    """Distinct captures that may go on to extraction: 2xx, plus zulo redirects on listing pages 2+."""
    fanout = listing_urls(seeds).where(F.col("page_no") >= 2).select(
        F.col("shop").alias("f_shop"), F.col("url").alias("f_url"), F.lit(True).alias("is_listing")
    )
    distinct = captures.select("capture_id", "run_id", "shop", "url", "status", "fetched_at").dropDuplicates(["capture_id"])
    flagged = distinct.join(fanout, (distinct.shop == fanout.f_shop) & (distinct.url == fanout.f_url), "left")
    ok = F.col("status").between(200, 299) | (
        (F.col("shop") == "zulo") & F.col("status").isin(301, 302) & F.coalesce(F.col("is_listing"), F.lit(False))
    )
    return flagged.where(ok).select("capture_id", "run_id", "shop", "url", "status", "fetched_at")


def url_resolve(pages: DataFrame) -> DataFrame:
    """Every ``<a>`` href on listing pages, resolved against the page URL."""
    listing = pages.where(F.col("role").isin("seed", "listing"))
    anchors = F.coalesce(F.col("fields")["anchors"], F.array().cast("array<string>"))
    return (
        listing.select("run_id", "url", F.posexplode(anchors).alias("pos0", "href"))
        .select("run_id", "url", (F.col("pos0") + 1).cast("int").alias("pos"), "href",
                resolve_url(F.col("url"), F.col("href")).alias("resolved"))
    )


def redirect_resolve(captures: DataFrame, seeds: DataFrame, pages: DataFrame, listings: DataFrame, max_hops: int = 10) -> DataFrame:
    """Follow redirects of wanted URLs through captures of the same run.

    The hop table is the latest capture per run and URL, metadata only, staged once. Each hop
    joins only the chains still moving to it and is staged too, so the plan stays one join deep
    and the loop ends as soon as no chain moves (at most ``max_hops`` hops). Zulo listing pages
    2 and up are never followed.
    """
    hop = stage(
        captures.select("run_id", "url", "status", "location", "fetched_at", "capture_id")
        .groupBy("run_id", "url")
        .agg(F.max_by(F.struct("status", "location"), latest_order()).alias("h"))
        .select("run_id", "url", "h.status", "h.location")
    )
    listing = wanted_listing_urls(pages, seeds).select(
        "run_id", "url", ((F.col("shop") == "zulo") & (F.col("page_no") >= 2)).alias("no_follow")
    )
    links = url_resolve(listings).select("run_id", F.col("resolved").alias("url"), F.lit(False).alias("no_follow"))
    wanted = listing.unionByName(links).groupBy("run_id", "url").agg(F.bool_or("no_follow").alias("no_follow"))
    is_redirect = F.col("status").isin(*REDIRECT_STATUSES) & F.col("location").isNotNull()
    current = stage(
        wanted.join(hop, ["run_id", "url"], "inner").select(
            "run_id", "url", F.col("url").alias("cur"), "status", "location", "no_follow",
            F.lit(0).alias("hops"), F.array("url").alias("seen"),
            F.when(~(is_redirect & ~F.col("no_follow")), F.lit("page")).alias("stop"),
        )
    )
    finished = [current.where(F.col("stop").isNotNull())]
    moving = current.where(F.col("stop").isNull())
    targets = hop.select("run_id", F.col("url").alias("cur"), "status", "location")
    for _ in range(max_hops):
        if moving.isEmpty():
            break
        nxt = moving.select(
            "run_id", "url", "no_follow", "seen",
            resolve_url(F.col("cur"), F.col("location")).alias("cur"), (F.col("hops") + 1).alias("hops"),
        )
        stop = (
            F.when(F.array_contains(F.col("seen"), F.col("cur")), "loop")
            .when(F.col("status").isNull(), "missing")
            .when(~is_redirect, "page")
        )
        stepped = stage(
            nxt.join(targets, ["run_id", "cur"], "left")
            .withColumn("stop", stop)
            .withColumn("seen", F.array_append("seen", F.col("cur")))
        )
        finished.append(stepped.where(F.col("stop").isNotNull()))
        moving = stepped.where(F.col("stop").isNull())
    finished.append(moving.withColumn("stop", F.lit("limit")))
    out = _redirect_out(finished[0])
    for f in finished[1:]:
        out = out.unionByName(_redirect_out(f))
    return out


def _redirect_out(df: DataFrame) -> DataFrame:
    return df.select(
        "run_id", "url", F.col("cur").alias("final_url"), F.col("status").cast("int").alias("final_status"),
        F.col("hops").cast("int").alias("hops"), "stop",
    )


def robots_filter(fanout: DataFrame, rules: DataFrame) -> DataFrame:
    """Drop listing URLs that their host's rules disallow.

    A rule applies when its host equals the URL's host ignoring case and its prefix (``*`` matching
    any characters) matches the start of the path plus query. The longest matching prefix decides,
    allow winning ties; no matching rule allows. The rules table is configuration-sized and
    broadcast after a size check.
    """
    distinct_rules = rules.select(F.lower("host").alias("r_host"), "prefix", "allow").distinct()
    pattern = F.concat(
        F.lit("^"),
        F.array_join(F.transform(F.split(F.col("prefix"), r"\*"), lambda p: F.concat(F.lit(r"\Q"), p, F.lit(r"\E"))), ".*"),
    )
    keyed = fanout.select(
        "shop", "seed_pos", "page_no", "url",
        F.lower(url_host(F.col("url"))).alias("u_host"), url_path_query(F.col("url")).alias("u_path"),
    )
    rules_keyed = distinct_rules.withColumn("pattern", pattern)
    applies = (F.col("u_host") == F.col("r_host")) & F.regexp_like(F.col("u_path"), F.col("pattern"))
    matched = keyed.join(bounded_broadcast(rules_keyed), applies, "left")
    best = F.max(F.when(F.col("prefix").isNotNull(), F.struct(F.char_length("prefix").alias("len"), F.col("allow").alias("allow"))))
    decided = matched.groupBy("shop", "seed_pos", "page_no", "url").agg(best.alias("best"))
    return decided.where(F.col("best").isNull() | F.col("best.allow")).select("shop", "seed_pos", "page_no", "url")
