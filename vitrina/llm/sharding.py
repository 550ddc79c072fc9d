"""Shards of equal size that keep linked documents together: balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import with_running_total, written

# Rows that one task sorts at a time when totals are summed in order.
ROWS_PER_STEP = 100_000


def _uniform(*parts: Column) -> Column:
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 30)) / float(1 << 30)


def balanced_shards(items: DataFrame, shards: int, rounds: int = 4) -> DataFrame:
    """Assign items to ``shards`` shards of nearly equal total size, cutting few links.

    ``items`` holds ``item`` (unique, not null), ``size`` (a positive long) and ``link``; items with
    one non-null ``link`` value are linked with each other and start in one shard, chosen by hash; of
    a link that takes more than a tenth of a shard, each item starts where its own hash says. In
    each round every linked item asks for the shard that holds most of its link's size. A quota for
    each pair of shards (as much as moves the other way, and a share of the free room) decides which
    part of the requests is met, so that no shard outgrows its capacity. Two last passes even out the
    sizes: shards that are too large give up their smallest unlinked items first. A link too large for one
    shard spreads over several. Returns ``items`` with ``shard``, 0 to ``shards - 1``.
    """
    count, total = items.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    capacity = total / shards
    # Fewer than 10 * shards links are that large.
    large = items.where("link is not null").groupBy("link").agg(F.sum("size").alias("held")).where(F.col("held") > capacity / 10)
    start = F.when(F.col("large") | F.col("link").isNull(), F.xxhash64("item")).otherwise(F.xxhash64("link", F.lit("start")))
    state = items.join(F.broadcast(large.select("link", F.lit(True).alias("large"))), "link", "left").select(
        "item", "size", "link", F.pmod(start, F.lit(shards)).cast("int").alias("shard")
    )
    for step in range(rounds):
        held = state.where("link is not null").groupBy("link", "shard").agg(F.sum("size").alias("held"), F.count(F.lit(1)).alias("items"))
        best = held.groupBy("link").agg(
            F.max_by("shard", F.struct("held", F.xxhash64("link", "shard"))).alias("wish"), F.sum("items").alias("items")
        ).where("items > 1").select("link", "wish")
        asked = written(state.join(best, "link", "left").withColumn("wish", F.coalesce("wish", "shard")), "requests")
        flows = asked.groupBy("shard", "wish").agg(F.sum("size").alias("flow"))
        # One row per pair of shards: a table of at most shards * shards rows.
        back = flows.select(F.col("shard").alias("wish"), F.col("wish").alias("shard"), F.col("flow").alias("back"))
        sizes = asked.groupBy("shard").agg(F.sum("size").alias("filled")).withColumnRenamed("shard", "wish")
        wishes = flows.where("shard != wish").groupBy("wish").agg(F.sum("flow").alias("wanted"))
        room = F.greatest(F.lit(0.0), 1.02 * capacity - F.coalesce("filled", F.lit(0)))
        quota = F.least(F.coalesce("back", F.lit(0)), "flow") + room * F.col("flow") / F.col("wanted")
        quotas = flows.where("shard != wish").join(back, ["shard", "wish"], "left").join(sizes, "wish", "left").join(wishes, "wish")
        quotas = quotas.select("shard", "wish", F.least(F.lit(1.0), quota / F.col("flow")).alias("part"))
        moves = _uniform(F.col("item"), F.lit(step)) < F.coalesce("part", F.lit(0.0))
        state = asked.join(F.broadcast(quotas), ["shard", "wish"], "left").select(
            "item", "size", "link", F.when(moves, F.col("wish")).otherwise(F.col("shard")).alias("shard")
        )
    for _ in range(2):
        state = _evened(state, shards, capacity, max(1, count // ROWS_PER_STEP))
    return items.drop("size", "link").join(state, "item")


def _evened(state: DataFrame, shards: int, capacity: float, spread: int) -> DataFrame:
    """Move what exceeds the capacity of a shard into the shards with room."""
    linked = F.count(F.lit(1)).alias("items")
    groups = state.where("link is not null").groupBy("link").agg(linked).where("items > 1").select("link", F.lit(1).alias("linked"))
    ranked = state.join(groups, "link", "left").withColumns(
        {"class": F.when(F.col("linked") == 1, -100).otherwise(0) - F.floor(4 * F.log2(F.col("size") + 1.0)).cast("int"), "step": F.pmod(F.xxhash64("item", F.lit("step")), F.lit(spread)).cast("int")}
    ).drop("linked")
    order = [F.desc("size"), F.col("item")]
    filled = written(with_running_total(ranked, "before", F.col("size"), ["shard"], ["class", "step"], order), "filled")
    stays = F.col("before") + F.col("size") <= F.ceil(F.lit(capacity))
    moving = filled.where(~stays).withColumn("all", F.lit(0)).drop("before")
    moving = with_running_total(moving, "before", F.col("size"), ["all"], ["class", "step"], order)
    # At most ``shards`` rows: where the free room of each shard begins when laid end to end.
    used = {row["shard"]: row["used"] for row in filled.where(stays).groupBy("shard").agg(F.sum("size").alias("used")).collect()}
    ends, at = [], 0.0
    for shard in range(shards):
        at += max(0.0, capacity - used.get(shard, 0))
        ends.append(at)
    target = F.least(F.lit(shards - 1), F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= F.col("before") + F.col("size") / 2)))
    kept = filled.where(stays).select("item", "size", "link", "shard")
    return written(kept.union(moving.select("item", "size", "link", target.alias("shard"))), "evened")


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put documents into ``shards`` shards of nearly equal bytes, equal texts together where they fit.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A document's size is its UTF-8
    bytes plus 8 for its id; a null text counts as none. Repeated rows and rows without an id are
    placed like others. Returns one row per input row: ``doc_id``, ``size``,
    ``text_crc32``, ``law`` (``bytes``: sizes are kept near equal), ``shard``, ``slot`` (its place in
    the shard, from 0 without gaps) and ``grown_shard`` (null: a further shard deals all rows anew).
    """
    text = F.coalesce("text", F.lit(""))
    items = written(
        docs.select(
            F.monotonically_increasing_id().alias("item"),
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.xxhash64(text, F.octet_length(text)).alias("link"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
        ),
        "items",
    )
    placed = balanced_shards(items, shards).withColumn("step", F.floor(F.col("item") / ROWS_PER_STEP))
    slots = with_running_total(placed, "slot", F.lit(1), ["shard"], ["step"], [F.col("item")])
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard")
    )
