"""Secrets in texts: known formats, and credential values that would take many guesses.

The number of guesses is that of the cheapest way to put a value together from common words, dates,
repeated characters, keyboard walks and single characters tried one by one.
"""

from __future__ import annotations

import json
import math
import os
import re
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Names that announce a credential, and a value of any printable characters after them.
CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credential|(?:api|access|auth|private)[_-]?key)s?["']?\x20*[:=]\x20*["']?([^\s"'<>,;]{6,})""",
    re.ASCII | re.IGNORECASE,
)
KINDS = ("assign", "access", "hex", "guess")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
KEY_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
SPANS = "array<struct<kind:string,start:int,end:int,log10_guesses:double>>"


class Ranks(dict[str, int]):
    """Known words and their rank, from 1, and how long the longest of them is."""

    def __init__(self, ranks: dict[str, int]) -> None:
        super().__init__(ranks)
        self.longest = max(map(len, ranks), default=0)


@lru_cache(maxsize=2)
def word_ranks(vocabulary: str) -> Ranks:
    """Whole words of a public vocabulary file and their rank, common ones first."""
    with open(vocabulary, encoding="utf-8") as file:
        pieces = json.load(file)["model"]["vocab"]
    words = (piece.removesuffix("</w>") for piece in sorted(pieces, key=pieces.get) if piece.endswith("</w>"))
    return Ranks({word: rank for rank, word in enumerate((word for word in words if len(word) > 2 and word.isascii() and word.isalpha()), 1)})


def _neighbours() -> set[str]:
    pairs = {a + b for row in KEY_ROWS for a, b in zip(row, row[1:], strict=False)}
    pairs |= {a + b for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:], strict=False) for a, b in zip(upper, lower, strict=False)}
    return pairs | {pair[::-1] for pair in pairs}


WALK = _neighbours()


def _character(char: str) -> float:
    return math.log10(10 if char.isdigit() else 26 if char.isascii() and char.isalpha() else 33)


def _cheapest_run(starts: list[int], best: list[float], end: int) -> float:
    """Least cost up to ``end`` with a run of 3 or more characters from one of ``starts`` or from ``end - 3``.

    A run costs the logarithm of its length. So a later start that costs no more always wins, and one
    that an earlier start has caught up with never wins again; both kinds of losers leave ``starts``.
    """
    while starts and best[starts[-1]] >= best[end - 3]:
        starts.pop()
    kept, least = [], math.inf
    for start in [*starts, end - 3]:
        cost = best[start] + math.log10(end - start)
        if cost < least:
            kept.append(start)
            least = cost
    starts[:] = kept
    return least


def log10_guesses(value: str, ranks: Ranks) -> float:
    """The cost of the cheapest segmentation of ``value``, as a power of ten.

    Repeats and keyboard walks may begin and end anywhere. Few of their starts stay in question at a
    time, so work grows nearly in proportion to the length.
    """
    lower = value.lower() if value.isascii() else value
    best = [0.0] + [math.inf] * len(value)
    repeat = walk = 0
    repeats: list[int] = []
    walks: list[int] = []
    for start in range(len(value) + 1):
        if start > 1 and value[start - 1] != value[start - 2]:
            repeat, repeats = start - 1, []
        if start > 1 and lower[start - 2 : start] not in WALK:
            walk, walks = start - 1, []
        if start - repeat > 2:
            best[start] = min(best[start], _cheapest_run(repeats, best, start) + _character(value[start - 1]))
        if start - walk > 2:
            best[start] = min(best[start], _cheapest_run(walks, best, start) + math.log10(36 * 4))
        if start == len(value):
            break
        here = best[start]
        options = [(start + 1, _character(value[start]))]
        for end in range(start + 3, min(start + ranks.longest, len(value)) + 1):
            rank = ranks.get(lower[start:end])
            if rank:
                options.append((end, math.log10(rank + 1) + (0.3 if value[start:end] != lower[start:end] else 0)))
        date = DATE.match(value, start)
        if date:
            options.append((date.end(), math.log10(119 * (365 if len(date[0]) > 4 else 1))))
        for end, cost in options:
            best[end] = min(best[end], here + cost)
    return best[-1]


def find_secrets(text: str | None, ranks: Ranks, least: float) -> list[tuple[str, int, int, float | None]]:
    """All spans of ``text`` by start, then kind: (kind, start, end, cost of the value if it has one)."""
    text, found = text or "", []
    if ":" in text or "=" in text:
        for match in ASSIGN.finditer(text):
            if len(match[2]) >= 8:
                found.append(("assign", *match.span(), log10_guesses(match[2], ranks)))
        known = [(start, end) for _, start, end, _ in found]
        for match in CONTEXT.finditer(text):
            start, end = match.span(1)
            cost = log10_guesses(match[1], ranks)
            if cost >= least and not any(a <= start and end <= b for a, b in known):
                found.append(("guess", start, end, cost))
    if "AKIA" in text:
        found += [("access", *match.span(), None) for match in ACCESS.finditer(text)]
    found += [("hex", *match.span(), None) for match in HEX.finditer(text)]
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


def secret_spans(text: Column, vocabulary: str, least: float = 9.0) -> Column:
    """Spans of secrets in a text column: ``kind``, ``start``, ``end`` (exclusive) and ``log10_guesses``.

    Offsets count code points. ``assign`` is a credential name with a value of 8 characters or more,
    ``access`` an access key id, ``hex`` a run of 32 or more hex digits, ``guess`` a value after a
    credential name, outside those, that takes at least 10**``least`` guesses. A null or empty text
    has none. ``vocabulary`` is the path of a vocabulary file on the machine that calls this; the
    word ranks travel with the task.
    """
    ranks = word_ranks(vocabulary)

    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end", "log10_guesses")
        return pd.Series([[dict(zip(names, span, strict=True)) for span in find_secrets(text, ranks, least)] for text in texts])

    return scan(text)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
