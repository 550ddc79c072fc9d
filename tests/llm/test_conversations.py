"""The trie of openings and the repair of conversations against plain versions. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vitrina.llm import conversation_repair as repair
from vitrina.llm import conversation_trie as trie

TURNS = "conv_id long, turns array<struct<role:string,text:string>>, n_convs string"


def plain_trie(conversations):
    members, ends = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
        ends[tuple(turns)].append(conv_id)
    rows = []
    for node, held in members.items():
        under = [other for other in members if other[: len(node)] == node]
        children = [other for other in under if len(other) == len(node) + 1]
        leaves = [leaf for leaf in under if not any(len(other) > len(leaf) and other[: len(leaf)] == leaf for other in under)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1].encode()) for other in under if other)
        digest = hashlib.sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()
        rows.append((min(held), len(node), min(members[node[:-1]]) if node else None, len(held), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


@pytest.mark.parametrize("container", [1000, 6, 1])
def test_trie_equals_a_plain_count(spark, container):
    pick = random.Random(5)
    turn = [("user", "a"), ("user", "é"), ("", ""), ("a", "user")]
    conversations = [(i * 3, [pick.choice(turn) for _ in range(pick.randrange(5))]) for i in range(60)]
    conversations += [(1000 + i, [turn[0]] * 30) for i in range(20)] + [(2000, [turn[0]] * 40), (2001, [])]
    rows = spark.createDataFrame([(*row, "x") for row in conversations], TURNS).repartition(3)
    rows = rows.withColumn("turns", F.transform("turns", lambda each: trie.turn(each["role"], each["text"])))
    assert sorted((tuple(row) for row in trie.prefix_trie(rows, container).collect()), key=str) == plain_trie(conversations)
    assert trie.prefix_trie(rows.where("false"), container).count() == 0


def plain_edits(turns):
    """The cheapest edits by trying all: (cost, edits)."""
    best = {("", ""): 0}
    reach = {"": "su", "s": "u", "u": "a", "a": "u"}

    def inserted(found):
        for _ in range(3):
            for (last, edits), cost in list(found.items()):
                for letter in set(reach[last]) & {"u", "a"}:
                    key = (letter, edits + "I")
                    found[key] = min(found.get(key, 99), cost + 3)
        return found

    for initial, fault in turns:
        after = {}
        for (last, edits), cost in inserted(best).items():
            options = [(last, "D", 4)]
            if fault not in ("blank", "duplicate"):
                stays = 3 * (fault == "truncated")
                options += [(letter, "K", stays) for letter in reach[last] if letter == initial]
                options += [(letter, "R", 3 + stays) for letter in reach[last] if letter in "ua"]
            for letter, edit, more in options:
                key = (letter, edits + edit)
                after[key] = min(after.get(key, 99), cost + more)
        # From any state two inserted turns lead to any other that can still be reached, so worse beginnings never win.
        best = {key: cost for key, cost in after.items() if cost <= min(after.values()) + 7}
    return min((cost, edits) for (last, edits), cost in inserted(best).items() if last in ("", "a"))


def test_edits_are_the_cheapest_and_first():
    kinds = [*itertools.product("sua", ["", "truncated"]), ("u", "blank"), ("a", "duplicate"), ("", ""), ("t", "truncated")]
    cases = [case for size in range(3) for case in itertools.product(kinds, repeat=size)]
    pick = random.Random(1)
    cases += [[pick.choice(kinds) for _ in range(pick.choice([3, 4, 5]))] for _ in range(150)]
    for turns in cases:
        assert repair.cheapest_edits(turns) == plain_edits(turns), turns


def test_repaired_conversations(spark):
    rows = [
        (1, []),
        (2, None),
        (3, [(3, "assistant", "Yes."), (0, "user", "Really?"), (None, "system", "Be kind. \n")]),
        (4, [(0, "user", "Hi!"), (0, "user", "Hi!"), (5, "user", " \t"), (7, "assistant", "cut off"), (8, None, None)]),
        (5, [(i, "ua"[i % 2] if i % 50 else "tool", f"Turn {i}.") for i in range(2000)]),
    ]
    table = spark.createDataFrame(rows, "conv_id long, turns array<struct<turn:long,role:string,text:string>>").withColumn("cost", F.lit("x"))
    found = {row.conv_id: row for row in repair.repair(table).collect()}
    assert [tuple(found[number])[1:8] for number in (1, 2)] == [(0, 0, 0, 0, 0, 0, "")] * 2 and found[1].turns == []
    assert tuple(found[3])[1:8] == (2, 0, 0, 0, 0, 0, "KKK")
    assert [turn.role for turn in found[3].turns] == ["system", "user", "assistant"]
    assert tuple(found[4])[1:8] == (5, 2, 1, 1, 3, 15, "KDDKD")
    assert found[5].cost == 3 * 40 and found[5].audit.count("R") == 40 and len(found[5].turns) == 2000
    assert repair.repair(table.where("false")).count() == 0
