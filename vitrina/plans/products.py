"""Products across crawls and shops: brands, discounts, versions, matches and refreshed offers.

All views but the last start from the offers that pass the gate, in every crawl run. An offer is
the same product in several runs when shop and canonical URL agree, since its link may be written
differently each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions import text as tx
from vitrina.operators import frontier as fr
from vitrina.operators import offers as of
from vitrina.operators.joins import bounded_broadcast
from vitrina.plans.crawl import DEFAULT_SAMPLE_SEED, Crawl, crawl_gate, feed_records, load_crawl, set_aside, typed_prices
from vitrina.session import stage
from vitrina.sources import tables

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CONTENT = (
    "title", "list_price_text", "sale_price_text", "currency", "product_type", "brand_key", "model_key",
    "sold_out", "quantity",
)


def gated_offers(spark: SparkSession, base: str, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """Offers of the shops that pass in their run, with ``seen_at``, the crawl time in the shop's header."""
    return published_offers(load_crawl(spark, base), seed)


def published_offers(c: Crawl, seed: int = DEFAULT_SAMPLE_SEED) -> DataFrame:
    """``gated_offers`` of a crawl that the caller has at hand."""
    gate, _ = crawl_gate(feed_records(c), seed)
    heads = c.headers.join(gate.where("passed"), ["run_id", "shop"], "left_semi").select(
        "run_id", "shop", F.try_to_timestamp("last_update", F.lit(TIME_FORMAT)).alias("seen_at")
    )
    return c.offers.join(heads, ["run_id", "shop"]).select("run_id", "shop", "url", "canonical_url", "seen_at", *CONTENT)


def brand_fill(spark: SparkSession, base: str) -> DataFrame:
    """Give every published offer a brand, from its title where the shop names none."""
    return filled_brands(gated_offers(spark, base))


def filled_brands(offers: DataFrame) -> DataFrame:
    """Find missing brands among those that other offers of the run carry.

    A brand equal to the product type is a stand-in for none. Consecutive title words that make up
    a known brand name it; the longest brand wins, then the one that starts first.
    """
    own = F.when((F.col("brand_key") != "") & ~F.col("brand_key").eqNullSafe(F.col("product_type")), F.col("brand_key"))
    offers = offers.withColumn("own", own)
    known = offers.where("own is not null").select("run_id", F.col("own").alias("found")).distinct()
    longest = known.groupBy("run_id").agg(F.max(F.length("found")).alias("longest"))
    # A tab marks the end of a word, as key flattening keeps it; words that flatten to nothing go.
    words = F.split(tx.flatten_key(F.regexp_replace("title", r"(?U)\s+", "\t")), "\t")
    open_offers = offers.where("own is null").join(longest, "run_id").select(
        "run_id", "canonical_url", "longest", F.filter(words, lambda word: word != "").alias("words")
    ).where(F.size("words") > 0)
    spans = F.flatten(F.transform(
        F.sequence(F.lit(1), F.size("words")),
        lambda start: F.transform(
            F.sequence(F.lit(1), F.least(F.col("longest"), F.size("words") - start + 1)),
            lambda count: F.struct(F.array_join(F.slice("words", start, count), "").alias("found"), start.alias("start")),
        ),
    ))
    named = open_offers.select("run_id", "canonical_url", F.explode(spans).alias("span")).select("run_id", "canonical_url", "span.*")
    best = named.join(known, ["run_id", "found"]).groupBy("run_id", "canonical_url").agg(
        F.max_by("found", F.struct(F.length("found"), -F.col("start"))).alias("found")
    )
    return offers.join(best, ["run_id", "canonical_url"], "left").select(
        "run_id", "shop", "url", F.coalesce("own", "found").alias("brand"),
        F.when(F.col("own").isNotNull(), "own").when(F.col("found").isNotNull(), "title").otherwise("none").alias("origin"),
    )


def discount_check(spark: SparkSession, base: str) -> DataFrame:
    """Compare every announced sale price with what the shop charged for the product before."""
    return checked_discounts(gated_offers(spark, base))


def checked_discounts(offers: DataFrame) -> DataFrame:
    """``past_low`` is the lowest price paid in earlier runs; a discount is genuine when below it."""
    list_price, sale_price = typed_prices(F.col("list_price_text"), F.col("sale_price_text"))
    earlier = Window.partitionBy("shop", "canonical_url").orderBy("seen_at", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    priced = offers.select("run_id", "shop", "canonical_url", "seen_at", list_price.alias("list_price"), sale_price.alias("sale_price"))
    return priced.withColumn("past_low", F.min(F.coalesce("sale_price", "list_price")).over(earlier)).where("sale_price is not null").select(
        "run_id", "shop", F.col("canonical_url").alias("url"), "list_price", "sale_price", "past_low",
        (F.col("sale_price") < F.col("past_low")).alias("genuine"),
    )


def offer_versions(spark: SparkSession, base: str) -> DataFrame:
    """One row per stretch of runs in which an offer stayed the same."""
    return versions(gated_offers(spark, base))


def versions(offers: DataFrame) -> DataFrame:
    """Number the contents of each offer in time order; runs without the offer change nothing."""
    runs = Window.partitionBy("shop", "canonical_url").orderBy("seen_at", "run_id")
    content = F.struct(*CONTENT)
    starts = offers.withColumn("starts", (~content.eqNullSafe(F.lag(content).over(runs))).cast("int"))
    numbered = starts.withColumn("version", F.sum("starts").over(runs).cast("int"))
    return numbered.groupBy("shop", F.col("canonical_url").alias("url"), "version", *CONTENT).agg(
        F.min("seen_at").alias("first_seen"), F.max("seen_at").alias("last_seen"), F.count(F.lit(1)).cast("int").alias("runs")
    ).select("shop", "url", "version", "first_seen", "last_seen", "runs", *CONTENT)


def product_match(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """The most similar offer of every other shop, by the words of the titles."""
    return matches(gated_offers(spark, base), threshold)


def title_words(title: F.Column) -> F.Column:
    """Distinct words of a title, without case, accents and the shops' stop words, in a fixed order."""
    words = F.split(tx.remove_marks(F.lower(title)), r"[^\p{L}\p{Nd}]+")
    return F.array_sort(F.array_distinct(F.filter(words, lambda word: (word != "") & ~word.isin(*tx.BASE_STOP_WORDS))))


def matches(offers: DataFrame, threshold: float) -> DataFrame:
    """Match offers of different shops in one run and product type.

    Titles as similar as ``threshold`` share at least one of their rarest words, so only those few
    words are joined on. Offers of a shop with the same words are compared as one.
    """
    group = ["run_id", "product_type", "shop", "words"]
    offers = offers.withColumn("words", title_words(F.col("title"))).where((F.size("words") > 0) & F.col("product_type").isNotNull())
    titles = stage(offers.groupBy(*group).agg(F.min("url").alias("match_url")))
    each = titles.select(*group, F.explode("words").alias("word"))
    counts = each.groupBy("run_id", "product_type", "word").agg(F.count(F.lit(1)).alias("uses"))
    # One title's words at a time: the rarest come first.
    ranked = each.join(counts, ["run_id", "product_type", "word"]).groupBy(*group).agg(
        F.array_sort(F.collect_list(F.struct("uses", "word"))).alias("ranked")
    )
    needed = F.ceil(F.size("words") * threshold - 1e-9).cast("int")
    rare = ranked.select(*group, F.explode(F.slice("ranked", F.lit(1), F.size("words") - needed + 1)).alias("rare")).select(*group, "rare.word")
    others = rare.join(titles, group).select(
        "run_id", "product_type", "word", F.col("shop").alias("match_shop"), F.col("words").alias("match_words"), "match_url"
    )
    common = F.size(F.array_intersect("words", "match_words"))
    pairs = rare.join(others, ["run_id", "product_type", "word"]).where("shop != match_shop").withColumn(
        "similarity", common / (F.size("words") + F.size("match_words") - common)
    )
    best = pairs.where(F.col("similarity") >= threshold).groupBy(*group, "match_shop").agg(
        F.min_by(F.struct("match_url", "similarity"), F.struct(-F.col("similarity"), "match_url")).alias("best")
    )
    return offers.join(best, group).select("run_id", "shop", "url", "match_shop", "best.match_url", "best.similarity")


def refresh_offers(spark: SparkSession, base: str) -> DataFrame:
    """Offers of runs that only revisit product pages.

    A page takes its listing card from the latest earlier crawl that lists it. Rejected pages, and
    pages that no earlier crawl lists, go to a table of their own with the reason.
    """
    captures, seeds = tables.read_captures(spark, base), tables.read_seeds(spark, base)
    crawled = bounded_broadcast(stage(fr.seed_page_runs(captures, seeds)))
    starts = bounded_broadcast(stage(captures.groupBy("run_id").agg(F.min("fetched_at").alias("started"))))
    pages = fr.choose_pages(fr.extracted_pages(captures.join(crawled, "run_id", "left_anti"), seeds))
    visits = stage(pages.join(starts, "run_id").select(
        "run_id", "started", F.col("url_key").alias("canonical_url"), "shop", "url", "capture_id", "fields"
    ))
    page = ["run_id", "canonical_url"]
    cards = load_crawl(spark, base).cards
    card = F.struct(*(name for name in cards.columns if name not in ("run_id", "canonical_url")))
    latest = stage(last_cards(visits.select(*page, "started"), cards.select(*page, card.alias("card")).join(starts, "run_id")))
    detail = visits.select(*page, "capture_id", "fields").join(latest, page).select(*page, "capture_id", "fields", "card.*")
    evaluated = stage(of.evaluate_offers(detail))
    unlisted = visits.join(latest, page, "left_anti").select("run_id", "shop", F.col("canonical_url").alias("url"), "capture_id", F.lit("unlisted").alias("reason"))
    rejected = of.rejected(evaluated).select("run_id", "shop", F.col("canonical_url").alias("url"), "capture_id", F.col("reject_reason").alias("reason"))
    set_aside(rejected.union(unlisted), visits, base, "refresh_offers")
    return of.accepted(evaluated).join(latest.select(*page, "card_run_id"), page).select(
        "run_id", "shop", F.col("canonical_url").alias("url"), "card_run_id", *CONTENT
    )


def last_cards(visits: DataFrame, cards: DataFrame) -> DataFrame:
    """Each visit that an earlier run lists, with the ``card`` of the latest such run.

    Visits and cards of a URL are read once, in time order, so the work doesn't grow with visits
    times runs.
    """
    earlier = Window.partitionBy("canonical_url").orderBy("started", "run_id").rowsBetween(Window.unboundedPreceding, -1)
    both = cards.unionByName(visits, allowMissingColumns=True)
    listed = F.when(F.col("card").isNotNull(), F.struct("card", F.col("run_id").alias("card_run_id")))
    return both.withColumn("listed", F.last(listed, ignorenulls=True).over(earlier)).where("card is null and listed is not null").select(
        "run_id", "canonical_url", "listed.*"
    )
