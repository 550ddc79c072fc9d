"""Repairing the structure of conversations with the fewest edits.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Four states say where one stands in that pattern, so the cheapest way to repair the
first turns needs four costs only, and so does the cheapest way to finish from a state. Both meet in
the middle of a conversation; the state where they meet cheapest splits it into two smaller tasks of
the same kind. Memory thus grows with the number of turns alone, however many edits are weighed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
# What a turn costs that stays although its text breaks off.
TRUNCATED_COST = 3
# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
STATES = range(4)
FOLLOWS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
# Turns that have to be inserted after the last one to end well.
ENDINGS = {0: "", 1: "ua", 2: "a", 3: ""}
ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\v\f\r"
ADJACENT = {"su", "ua", "au"}

RESULT = (
    "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "turns array<struct<role:string,text:string>>"
)

# A turn as the edits see it: the first letter of its role, and whether it must go or breaks off.
Turn = tuple[str, str]


def fault_of(role: str, text: str, seen: set[tuple[str, str]]) -> str:
    """The first fault of a turn: ``blank``, ``duplicate`` (of one in ``seen``), ``truncated`` or none."""
    last = text.rstrip(WHITE_SPACE)[-1:]
    if not last:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return "" if last in ".!?" else "truncated"


@lru_cache(maxsize=10_000)
def steps(turn: Turn) -> list[tuple[int, int, int, str]]:
    """What can be done with one turn: state before, state after, cost and edits in order.

    A needed turn is inserted right before the one that follows it, so no list of edits for some turns
    is the beginning of another for the same turns, and the order of two such lists is settled early.
    """
    initial, fault = turn
    found = []
    for state in STATES:
        found.append((state, state, COSTS[DELETE], DELETE))
        if fault in ("blank", "duplicate"):
            continue
        stays = TRUNCATED_COST if fault == "truncated" else 0
        places = [(state, 0, "")]
        for letter, after in FOLLOWS[state].items():
            if letter in ROLES:
                places.append((after, COSTS[INSERT], INSERT))
        for place, paid, edits in places:
            for letter, after in FOLLOWS[place].items():
                if letter == initial:
                    found.append((state, after, paid + stays + COSTS[KEEP], edits + KEEP))
                elif letter in ROLES:
                    found.append((state, after, paid + stays + COSTS[REROLE], edits + REROLE))
    return found


def _ahead(turns: Sequence[Turn], start: int, end: int, state: int) -> list[tuple[float, int]]:
    """Per state: least cost of ``turns[start:end]`` from ``state``, and the rank of its first list of edits."""
    costs, ranks = [math.inf] * 4, [0] * 4
    costs[state] = 0
    for at in range(start, end):
        best: list[tuple] = [(math.inf,)] * 4
        for before, after, cost, edits in steps(turns[at]):
            reached = (costs[before] + cost, ranks[before], edits)
            if reached < best[after]:
                best[after] = reached
        order = sorted(STATES, key=lambda state: best[state][1:])
        costs = [reached[0] for reached in best]
        for rank, reached_state in enumerate(order):
            ranks[reached_state] = rank
    return list(zip(costs, ranks, strict=True))


def _behind(turns: Sequence[Turn], start: int, end: int, goal: Sequence[float]) -> list[float]:
    """Per state: least cost of ``turns[start:end]`` from there, with ``goal`` paid at the end."""
    costs = list(goal)
    for at in range(end - 1, start - 1, -1):
        best = [math.inf] * 4
        for before, after, cost, _ in steps(turns[at]):
            best[before] = min(best[before], cost + costs[after])
        costs = best
    return costs


def cheapest_edits(turns: Sequence[Turn]) -> tuple[int, str]:
    """The least cost that makes ``turns`` sound, and the edits in order; of equals the first by ASCII."""
    ending = [len(ENDINGS[state]) * COSTS[INSERT] for state in STATES]
    ahead = _ahead(turns, 0, len(turns), 0)
    total, _, last = min((cost + ending[state], rank, state) for state, (cost, rank) in enumerate(ahead))
    edits = []
    open_parts = [(0, len(turns), 0, last)]
    while open_parts:
        start, end, state, goal = open_parts.pop()
        if end - start == 1:
            edits.append(min((cost, done) for before, after, cost, done in steps(turns[start]) if (before, after) == (state, goal))[1])
        elif end > start:
            middle = (start + end) // 2
            behind = _behind(turns, middle, end, [0 if state == goal else math.inf for state in STATES])
            ahead = _ahead(turns, start, middle, state)
            _, _, meeting = min((cost + behind[state], rank, state) for state, (cost, rank) in enumerate(ahead))
            open_parts += [(middle, end, meeting, goal), (start, middle, state, meeting)]
    return int(total), "".join(edits) + INSERT * len(ENDINGS[last])


def repaired_turns(turns: Sequence[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """Roles and texts after the edits of ``audit``."""
    result, state, rows = [], 0, iter(turns)
    for edit in audit:
        role, text = ("", "") if edit == INSERT else next(rows)
        if edit == DELETE:
            continue
        letter = role[:1] if edit == KEEP else next(letter for letter in FOLLOWS[state] if letter in ROLES)
        state = FOLLOWS[state][letter]
        result.append((role if edit == KEEP else ROLES[letter], text))
    return result


def examined(turns: list[dict]) -> tuple:
    """Counts of faults, the edits and the repaired turns of one conversation."""
    turns = sorted(turns, key=lambda turn: (turn["turn"] is not None, turn["turn"] or 0, turn["role"] or "", turn["text"] or ""))
    texts = [(turn["role"] or "", turn["text"] or "") for turn in turns]
    seen: set[tuple[str, str]] = set()
    faults = []
    for role, text in texts:
        faults.append(fault_of(role, text, seen))
        seen.add((role, text))
    numbers = {turn["turn"] for turn in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:1] + b[:1] not in ADJACENT for (a, _), (b, _) in zip(texts, texts[1:], strict=False))
    cost, audit = cheapest_edits([(role[:1], fault) for (role, _), fault in zip(texts, faults, strict=True)])
    repaired = [{"role": role, "text": text} for role, text in repaired_turns(texts, audit)]
    return gaps, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"), illegal, cost, audit, repaired


def _examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    kinds = [*[pa.int64()] * 7, pa.string(), pa.list_(turn)]
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "turns"]
    for batch in batches:
        rows = [(conv_id, *examined(turns or [])) for conv_id, turns in zip(*(column.to_pylist() for column in batch.columns), strict=True)]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)], names=names)


def repair(conversations: DataFrame) -> DataFrame:
    """Find the faults of each conversation and repair its structure at the least cost.

    ``conversations`` needs ``conv_id`` and ``turns``, an array of structs with ``turn``, ``role`` and
    ``text`` in any order; other columns are ignored. Turns count in the order of ``turn`` (null
    first; ties by role and text); a null role or text is empty. The first fault of a turn counts:
    ``blank`` (nothing visible), ``duplicate`` (role and text were there before) or ``truncated``
    (doesn't end in a full stop, exclamation or question mark). ``gaps`` is how many turn numbers are
    missing between the first and the last, ``illegal`` how many neighbours can't follow each other.

    Blank and repeated turns are always deleted. ``audit`` lists the edits in order: K keeps a turn,
    R gives it another role, D deletes it, I inserts one without text; ``cost`` adds them up, and
    ``turns`` is the result. Of equally cheap lists the first by ASCII is taken. A conversation
    without turns needs no edits. One conversation has to fit into a task's memory.
    """
    return conversations.select("conv_id", "turns").mapInArrow(_examine, RESULT)
