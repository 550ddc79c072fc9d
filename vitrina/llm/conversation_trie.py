"""Which conversations begin alike: a burst trie over turns.

All conversations start in one container. A container with too many of them bursts: its members move
on to containers named by their next turns, and the nodes they passed become heads of the trie. What
is left are containers of a bounded size; each is sorted by turns and swept once into its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import written
from vitrina.operators.joins import bounded_broadcast

# Bytes that name a node: a hash of its last turn and of the node above it.
WIDTH = 16
# Conversations that one container may hold.
CONTAINER = 1000
# Turns that a container bursts by at most at a time.
DEEPEST_BURST = 8
NO_END = hashlib.sha256().hexdigest()
NODES = (
    "node binary, above binary, head boolean, depth long, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)


def turn(role: Column, text: Column) -> Column:
    """What the trie needs of a turn: a hash of role and text, and the text's UTF-8 bytes."""
    whole = F.concat_ws(":", F.octet_length(role), role, text)
    return F.struct(F.unhex(F.substring(F.sha2(whole, 256), 1, 2 * WIDTH)).alias("key"), F.octet_length(text).alias("size"))


def _path(turns: Column) -> Column:
    """The names of the nodes from the first turn to the last, one after the other."""

    def longer(path: Column, turn: Column) -> Column:
        return F.concat(path, F.unhex(F.substring(F.sha2(F.concat(F.substring(path, -WIDTH, WIDTH), turn["key"]), 256), 1, 2 * WIDTH)))

    return F.aggregate(turns, F.lit(b""), longer)


def _node(depth: Column) -> Column:
    """The name of the node at ``depth`` on a path; the root has an empty name."""
    return F.substring(F.col("path"), F.greatest(WIDTH * (depth - 1) + 1, F.lit(1)), WIDTH * F.least(depth, F.lit(1)))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turn the sorted conversations of each container into its nodes.

    Of conversations that end at a head only the list of their ids is hashed, as they come.
    """
    names = [column.split()[0] for column in NODES.split(", ")]
    kinds = [pa.binary(), pa.binary(), pa.bool_(), *[pa.int64()] * 7, pa.string()]
    container, nodes, open_nodes = None, [], []

    def closed() -> list[tuple]:
        """The nodes of a finished container: totals run upwards, and parents are known by their smallest member."""
        for node in reversed(nodes):
            node["leaves"] = node["leaves"] or 1
            node["saved"] += (node["convs"] - 1) * node["size"]
            if node["parent"] is not None:
                parent = nodes[node["parent"]]
                parent["children"] += 1
                parent["leaves"] += node["leaves"]
                parent["saved"] += node["saved"]
        return [
            (
                node["name"], node["above"], node["head"], node["depth"], node["conv"], None if node["parent"] is None else nodes[node["parent"]]["conv"],
                node["convs"], node["children"], node["leaves"], node["saved"], node["ends"].hexdigest() if node["ends"] else NO_END,
            )
            for node in nodes
        ]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)

    for batch in batches:
        done = []
        for own, path, conv_id, sizes, top, head in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if own != container:
                done += closed()
                container, nodes, open_nodes = own, [], []
            last = len(path) // WIDTH
            for depth in range(top, last + 1):
                name = path[WIDTH * (depth - 1) : WIDTH * depth] if depth else b""
                level = depth - top
                if level >= len(open_nodes) or nodes[open_nodes[level]]["name"] != name:
                    del open_nodes[level:]
                    nodes.append({
                        "name": name, "above": path[max(0, WIDTH * (depth - 2)) : WIDTH * max(0, depth - 1)], "head": head, "depth": depth, "conv": conv_id,
                        "parent": open_nodes[-1] if open_nodes else None, "size": sizes[depth - 1] if depth else 0,
                        "convs": 0, "children": 0, "leaves": 0, "saved": 0, "ends": None,
                    })
                    open_nodes.append(len(nodes) - 1)
                node = nodes[open_nodes[level]]
                node["convs"] += 1
                node["conv"] = min(node["conv"], conv_id)
            del open_nodes[last - top + 1 :]
            if node["ends"] is None:
                node["ends"] = hashlib.sha256(str(conv_id).encode())
            else:
                node["ends"].update(f",{conv_id}".encode())
        if done:
            yield batch_of(done)
    if nodes:
        yield batch_of(closed())


def prefix_trie(conversations: DataFrame, container: int = CONTAINER) -> DataFrame:
    """One row for each distinct opening of ``conversations``, the empty one included.

    ``conversations`` needs ``conv_id`` (a long, neither null nor repeated) and ``turns``, an array of
    ``turn`` without nulls; other columns are ignored. Returns, for each node of the trie: ``conv_id``
    (the smallest of the conversations that begin so), ``depth`` (turns), ``parent_conv_id`` (that of
    the opening one turn shorter; null for the empty one), ``n_convs``, ``n_children``, ``n_leaves``
    (openings below that nothing continues, or the node itself), ``saved_tokens`` (bytes of text that
    sharing saves in the node and below) and ``ends_sha256`` (of the ids of conversations that end
    here, ascending and joined by commas). Conversations without turns belong to the empty opening;
    an empty table gives no rows.

    However many conversations begin alike, no task holds more than ``container`` of them: heads are
    counted by partial sums, and the ids of conversations that end together are hashed as they pass.
    The turns of one conversation meet in one row, as keys of 16 bytes.
    """
    length = (F.length("path") / WIDTH).cast("int")
    members = written(
        conversations.select("conv_id", _path(F.col("turns")).alias("path"), F.col("turns.size").alias("sizes"), F.lit(0).alias("top")), "members"
    )
    reach = 1
    while True:
        # ``top`` is the depth of a member's container; beyond its length it has ended at a head.
        large = written(
            members.where(F.col("top") <= length).groupBy(_node(F.col("top")).alias("full")).count().where(F.col("count") > container).select("full"), "large"
        )
        if large.isEmpty():
            break
        placed = members.withColumn("full", _node(F.col("top"))).join(bounded_broadcast(large).withColumn("bursts", F.lit(True)), "full", "left")
        top = F.when(F.col("bursts") & (F.col("top") <= length), F.least(F.col("top") + reach, length + 1)).otherwise(F.col("top"))
        members = written(placed.select("conv_id", "path", "sizes", top.alias("top")), "members")
        reach = min(2 * reach, DEEPEST_BURST)

    held = F.least("top", length)
    swept = written(
        members.select(_node(held).alias("container"), "path", "conv_id", "sizes", held.alias("top"), (F.col("top") > length).alias("head"))
        .repartition("container").sortWithinPartitions("container", "path", "conv_id").mapInArrow(_sweep, NODES),
        "swept",
    )
    ends, below = swept.where("head").select("node", "ends_sha256"), swept.where("not head")

    passed = members.where("top > 0").select("conv_id", "path", "sizes", F.explode(F.sequence(F.lit(0), F.col("top") - 1)).alias("depth"))
    heads = written(
        passed.groupBy(_node(F.col("depth")).alias("node")).agg(
            F.min("depth").cast("long").alias("depth"), F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
            F.min(F.substring("path", F.lit(1), WIDTH * F.col("depth"))).alias("path"),
            F.min(F.when(F.col("depth") > 0, F.try_element_at("sizes", F.col("depth"))).otherwise(0)).alias("size"),
        ).withColumn("above", F.when(F.col("depth") > 0, _node(F.col("depth") - 1))),
        "heads",
    )
    tops = below.where("parent_conv_id is null").select("above", "n_leaves", "saved_tokens")
    hanging = tops.union(heads.where("depth > 0").select("above", F.lit(0), F.lit(0))).groupBy(F.col("above").alias("node")).agg(
        F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    own = heads.join(hanging, "node", "left").fillna(0, ["n_children", "leaves", "saved"])
    own = own.withColumns({"leaves": F.when(F.col("n_children") == 0, 1).otherwise(F.col("leaves")), "saved": F.col("saved") + (F.col("n_convs") - 1) * F.col("size")})
    upwards = own.select("leaves", "saved", "path", F.explode(F.sequence(F.lit(0), F.col("depth").cast("int"))).alias("up"))
    totals = upwards.groupBy(_node(F.col("up")).alias("node")).agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    parents = heads.select(F.col("node").alias("above"), F.col("conv_id").alias("parent"))
    upper = own.join(totals, "node").join(ends, "node", "left").join(parents, "above", "left").select(
        "conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.lit(NO_END)).alias("ends_sha256")
    )
    # Only the uppermost node of a container has its parent among the heads; the root has none.
    uppermost = F.col("parent_conv_id").isNull() & (F.col("depth") > 0)
    columns = upper.columns
    joined = below.where(uppermost).drop("parent_conv_id").join(parents.withColumnRenamed("parent", "parent_conv_id"), "above")
    return upper.union(joined.select(columns)).union(below.where(~uppermost).select(columns))
