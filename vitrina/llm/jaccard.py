"""Near-duplicate documents: an exact Jaccard self-join on word shingles.

Two sets whose similarity reaches the threshold differ in at most a known number of shingles. The
universe of shingles is cut into segments by hash, more of them for larger sets. If two similar
sets differ in ``e`` shingles, at least one of any ``e + 1`` segments is the same in both, or one of
half as many differs in at most one shingle. Each set therefore publishes keys: whole segments, or
segments with every one-deletion neighbour, whichever is estimated cheaper for its size band. Sets
that share no key can't be similar; those that share one are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.llm.graph import components
from vitrina.llm.hashing import mix, shingle_set
from vitrina.llm.tables import small, written

BITMAP_WORDS = 16
# Sets compared with each other in one step of a task; larger buckets are split into such blocks.
BLOCK = 2048
# A key that covers few shingles is shared by chance or through common passages. The estimate
# takes one shingle in twenty to be common, and a shared key to cost as much as a thousand own ones.
COMMON_SHARE, SHARED_COST = 0.05, 1000.0
SPARE_SEGMENTS = 1.25


def most_different(a: int, b: int, percent: int) -> int:
    """The most shingles in which sets of ``a`` and ``b`` shingles may differ and still be similar."""
    return (a + b) * (100 - percent) // (100 + percent)


@lru_cache(maxsize=None)
def segment_plan(band: int, percent: int) -> tuple[int, int]:
    """Numbers of one-deletion and of whole segments for sets of ``2**band`` to ``2**(band+1)-1`` shingles."""
    largest = 2 ** (band + 1) - 1
    needed = most_different(largest, largest, percent) + 1
    best = None
    for deletion in range((needed + 1) // 2 + 1):
        rest = max(0, needed - 2 * deletion)
        whole = int(np.ceil(SPARE_SEGMENTS * rest))
        held = 0.75 * largest / max(1, deletion + whole)
        cost = deletion * (1 + held) * (1 + SHARED_COST * COMMON_SHARE ** max(0.0, held - 1))
        cost += rest * (1 + SHARED_COST * COMMON_SHARE**held)
        if best is None or cost < best[0]:
            best = (cost, deletion, whole)
    return best[1], best[2]


def set_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of one set: similar sets that aren't equal have at least one in common."""
    size = len(shingles)
    largest_partner = 100 * size // percent
    if not size or not most_different(size, largest_partner, percent):
        return np.empty(0, np.uint64)
    values, found = mix(shingles), []
    for band in range(size.bit_length() - 1, largest_partner.bit_length()):
        deletion, whole = segment_plan(band, percent)
        count = deletion + whole
        segment = (shingles % np.uint64(count)).astype(np.int64)
        order = np.argsort(segment, kind="stable")
        held = np.bincount(segment, minlength=count)
        filled = np.flatnonzero(held)
        totals = np.zeros(count, np.uint64)
        totals[filled] = np.add.reduceat(values[order], np.cumsum(held)[filled] - held[filled])
        salt = mix(np.arange(count, dtype=np.uint64) + np.uint64((band + 1) << 40))
        whole_keys = mix(totals + salt)
        differ = most_different(size, min(largest_partner, 2 ** (band + 1) - 1), percent)
        keep = max(0, differ + 1 - 2 * deletion)
        # Of the whole segments, those with most shingles are the least likely to be shared by chance.
        rank = np.lexsort((whole_keys[deletion:], -held[deletion:]))[:keep] + deletion
        found.append(whole_keys[rank])
        if deletion:
            own = segment < deletion
            found += [whole_keys[:deletion], mix(totals[segment[own]] - values[own] + salt[segment[own]])]
    return np.unique(np.concatenate(found))


def parity_bitmap(shingles: np.ndarray) -> np.ndarray:
    """Parities of the shingle counts in hashed cells; two sets differ in at least the differing bits."""
    cells = (mix(shingles) % np.uint64(64 * BITMAP_WORDS)).astype(np.int64)
    odd = np.bincount(cells, minlength=64 * BITMAP_WORDS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in arrays]))).astype(np.int32)
    flat = np.concatenate(arrays) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(np.int64)))


def _describe(words: int, percent: int):
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(at, 1000) for at in range(0, batch.num_rows, 1000)):
                sets = [shingle_set(text, words) for text in part.column(1).to_pylist()]
                sizes = np.array([len(x) for x in sets], np.int64)
                nodes = mix(np.array([np.sum(mix(x + np.uint64(1)), dtype=np.uint64) for x in sets], np.uint64) + sizes.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(sizes), pa.array(nodes.view(np.int64)), _long_lists([parity_bitmap(x) for x in sets]), _long_lists([set_keys(x, percent) for x in sets])],
                    names=["doc_id", "source", "n_shingles", "node", "bits", "keys"],
                )

    return described


def _same(words: int, percent: int):
    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for text_a, text_b in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                if text_a != last:
                    last, held = text_a, shingle_set(text_a, words)
                other = shingle_set(text_b, words)
                shared = len(np.intersect1d(held, other, assume_unique=True))
                keep.append(100 * shared >= percent * (len(held) + len(other) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return same


def _source() -> Column:
    """Finds a row's text again, also where rows have no id or share one."""
    return F.xxhash64("doc_id", "text").alias("source")


def _may_link(percent: int) -> Column:
    apart = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda total, n: total + n)
    return apart <= F.floor((F.col("size_a") + F.col("size_b")) * (100 - percent) / (100 + percent))


def _cross_pairs(percent: int):
    """Pairs of one block whose bitmaps allow a link and that aren't connected yet."""

    def cross(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            side = table.column("side").to_numpy()
            node, part = table.column("node").to_numpy(), table.column("component").to_numpy()
            size = table.column("n_shingles").to_numpy()
            bits = table.column("bits").combine_chunks().flatten().to_numpy().view(np.uint64).reshape(-1, BITMAP_WORDS)
            left, right = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
            for x in left:
                others = right[(part[right] != part[x]) & ((side[right] != 2) | (node[right] > node[x]))]
                apart = np.bitwise_count(bits[others] ^ bits[x]).sum(axis=1, dtype=np.int64)
                others = others[apart <= (size[others] + size[x]) * (100 - percent) // (100 + percent)]
                if len(others):
                    ends = np.full(len(others), node[x])
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(ends, node[others])), pa.array(np.maximum(ends, node[others]))], names=["a", "b"])

    return cross


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted batches into one table per value of the first column."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        group = batch.column(0).to_numpy()
        edges = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1), batch.num_rows]
        if rest and rest[-1].column(0)[0].as_py() != group[0]:
            yield pa.Table.from_batches(rest)
            rest = []
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if start:
                yield pa.Table.from_batches(rest)
                rest = []
            rest.append(batch.slice(start, end - start))
    if rest:
        yield pa.Table.from_batches(rest)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Two documents are linked when
    100 * common shingles >= ``percent`` * all their shingles. Returns one row per input row:
    ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the group. A null or
    wordless text has no shingles and stays alone; one with fewer than ``words`` words has a single
    shingle of all of them. Rows with equal sets count as one node until the last step, and a group
    is followed through its links, never expanded into all its pairs. Rows without a ``doc_id`` link
    others too; ``component_id`` is null where no row of a group has one. ``percent`` is above 50.
    """
    sets = written(
        docs.select("doc_id", "text", _source()).mapInArrow(
            _describe(words, percent), "doc_id long, source long, n_shingles long, node long, bits array<long>, keys array<long>"
        ),
        "sets",
    )
    some = sets.where("n_shingles > 0")
    nodes = written(some.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.min("source").alias("source"), F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits")), "nodes")

    bucket = Window.partitionBy("key")
    keyed = some.select("node", "keys").dropDuplicates(["node"]).select("node", F.explode("keys").alias("key"))
    shared = written(
        keyed.select("key", "node", F.min("node").over(bucket).alias("low"), F.max("node").over(bucket).alias("high"), F.count("node").over(bucket).alias("members")).where("low < high"),
        "shared",
    )
    # The outermost nodes of a bucket stand for it at first: most copies are connected through them.
    stars = shared.select(F.explode(F.array("low", "high")).alias("hub"), "node").where("hub != node")
    stars = stars.select(F.least("hub", "node").alias("a"), F.greatest("hub", "node").alias("b")).distinct()
    a = nodes.select(F.col("node").alias("a"), F.col("bits").alias("bits_a"), F.col("n_shingles").alias("size_a"))
    b = nodes.select(F.col("node").alias("b"), F.col("bits").alias("bits_b"), F.col("n_shingles").alias("size_b"))
    stars = stars.join(a, "a").join(b, "b").where(_may_link(percent)).select("a", "b")
    links = _verified(stars, nodes, docs, words, percent)
    reached = components(links)

    # Members of one bucket that are still apart are compared with each other, block by block.
    members = shared.where("members > 2").select("key", "node", "members").join(reached, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = members.groupBy("key").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one < other").select("key")
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    met = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(F.least("own", other).alias("i"), F.greatest("own", other).alias("j")))
    spread = (
        members.join(apart, "key").withColumns({"blocks": blocks, "own": own}).withColumn("pair", F.explode(met))
        .select(
            F.xxhash64("key", "pair").alias("block"),
            F.when(F.col("pair.i") == F.col("pair.j"), 2).when(F.col("own") == F.col("pair.i"), 0).otherwise(1).alias("side"),
            "node", "component",
        )
        .join(nodes.select("node", "n_shingles", "bits"), "node")
        .select("block", "side", "node", "component", "n_shingles", "bits")
    )
    crossing = spread.repartition("block").sortWithinPartitions("block").mapInArrow(_cross_pairs(percent), "a long, b long").distinct()
    links = links.union(_verified(crossing, nodes, docs, words, percent))

    linked = nodes.select("node", "doc_id").join(components(links), "node")
    smallest = linked.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    groups = nodes.select("node", "doc_id").join(linked.join(smallest, "component").select("node", "component_id"), "node", "left")
    groups = groups.select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") > 0, F.col("node"))
    return (
        sets.select("doc_id", "n_shingles", alone.alias("node")).join(groups, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def _verified(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs of nodes whose texts really are similar."""
    pairs = written(pairs, "pairs")
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes.select("node", "source"), "node")
    texts = docs.select("text", _source()).join(small(wanted), "source").groupBy("node").agg(F.max("text").alias("text"))
    texts = written(texts, "texts")
    both = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b").select("a", "b", "text_a", "text_b")
    return written(both.mapInArrow(_same(words, percent), "a long, b long"), "verified")
