"""Test items inside training texts, found with a suffix automaton over words.

The automaton holds every run of words of every item. A text is read through it word by word; the
state always stands for the longest run that ends here and also occurs in an item. A run as long as
the window, or a whole item that is shorter, is an overlap.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.llm.tables import written

# Words of a lower-cased text in UTF-8: runs of digits, Latin letters and anything beyond ASCII.
WORDS = re.compile(rb"[0-9a-z\x80-\xff]+")
# Words of items in one automaton, which takes about 100 MB of a worker's memory.
BLOCK_WORDS = 250_000
OVERLAP = "n_words long, spans array<struct<first:int,last:int,start:int,end:int>>, items array<string>"


def split_words(text: bytes | None) -> list[bytes]:
    return WORDS.findall((text or b"").lower())


class SuffixAutomaton:
    """All word runs of a set of items, and which items hold each run of ``window`` words."""

    def __init__(self, items: Iterable[tuple[str | None, list[bytes]]], window: int) -> None:
        self.numbers: dict[bytes, int] = {}
        self.after: list[dict[int, int]] = [{}]
        self.link, self.longest = [-1], [0]
        numbered = [(item, [self.numbers.setdefault(word, len(self.numbers)) for word in words]) for item, words in items if words]
        for _, words in numbered:
            last = 0
            for word in words:
                last = self._extended(last, word)
        # Words a run needs to count, and the items that hold it, by the state of the run.
        self.runs: dict[int, tuple[int, set[str]]] = {}
        for item, words in numbered:
            self._mark(item, words, min(window, len(words)))
        # The nearest state with such a run, on the way from each state to shorter runs.
        self.nearest = [0] * len(self.after)
        for state in sorted(range(1, len(self.after)), key=self.longest.__getitem__):
            self.nearest[state] = state if state in self.runs else self.nearest[self.link[state]]

    def _new(self, longest: int, link: int, after: dict[int, int]) -> int:
        self.after.append(after)
        self.link.append(link)
        self.longest.append(longest)
        return len(self.after) - 1

    def _extended(self, last: int, word: int) -> int:
        """The state of the run at ``last`` with one more word."""
        if word in self.after[last]:
            return self._own_state(last, word)
        state = self._new(self.longest[last] + 1, 0, {})
        while last >= 0 and word not in self.after[last]:
            self.after[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._own_state(last, word)
        return state

    def _own_state(self, last: int, word: int) -> int:
        """The state after ``last`` and ``word``, split off if longer runs share it."""
        old = self.after[last][word]
        if self.longest[old] == self.longest[last] + 1:
            return old
        state = self._new(self.longest[last] + 1, self.link[old], dict(self.after[old]))
        self.link[old] = state
        while last >= 0 and self.after[last].get(word) == old:
            self.after[last][word] = state
            last = self.link[last]
        return state

    def _mark(self, item: str | None, words: list[int], window: int) -> None:
        state = 0
        for at, word in enumerate(words):
            state = self.after[state][word]
            while self.longest[self.link[state]] >= window:
                state = self.link[state]
            if at + 1 >= window:
                _, holders = self.runs.setdefault(state, (window, set()))
                if item is not None:
                    holders.add(item)

    def overlaps(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Stretches of ``words`` covered by overlaps (first word, last word + 1), and the items met."""
        after, link, longest, nearest, runs = self.after, self.link, self.longest, self.nearest, self.runs
        spans: list[tuple[int, int]] = []
        items: set[str] = set()
        state = length = 0
        for at, word in enumerate(map(self.numbers.get, words), 1):
            if word is None:
                state = length = 0
                continue
            following = after[state]
            while word not in following:
                state = link[state]
                length = longest[state]
                following = after[state]
            state = following[word]
            length += 1
            run = nearest[state]
            while run:
                needed, holders = runs[run]
                if length >= needed:
                    start = at - needed
                    while spans and spans[-1][1] >= start:
                        start = min(start, spans.pop()[0])
                    spans.append((start, at))
                    items |= holders
                run = nearest[link[run]]
        return spans, items


def automata(items: DataFrame, window: int, block_words: int = BLOCK_WORDS) -> Iterator[SuffixAutomaton]:
    """Automata of all items (``item_id``, ``text``), each of about ``block_words`` words; at least one.

    Items reach the driver one partition at a time; no more than one automaton's worth is held.
    """
    block, held = [], 0
    for item, text in items.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        if held >= block_words:
            yield SuffixAutomaton(block, window)
            block, held = [], 0
        block.append((item, split_words(text)))
        held += len(block[-1][1])
    yield SuffixAutomaton(block, window)


def _places(text: bytes, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Stretches of words with their places in characters."""
    words = [match.span() for match in WORDS.finditer(text.lower())]
    found, byte, char = [], 0, 0
    for first, last in spans:
        ends = []
        for edge in (words[first][0], words[last - 1][1]):
            char += len(text[byte:edge].decode(errors="replace"))
            byte = edge
            ends.append(char)
        found.append({"first": first, "last": last, "start": ends[0], "end": ends[1]})
    return found


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Stretches in order, those that touch or share words as one."""
    joined: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if joined and first <= joined[-1][1]:
            before = joined.pop()
            first, last = before[0], max(last, before[1])
        joined.append((first, last))
    return joined


def _scan(automaton: Broadcast):
    @F.pandas_udf(OVERLAP)
    def scan(texts: pd.Series, firsts: pd.Series, lasts: pd.Series, items: pd.Series) -> pd.DataFrame:
        rows = []
        for text, *before, known in zip(texts, firsts, lasts, items, strict=True):
            words = split_words(text)
            spans, met = automaton.value.overlaps(words)
            if known is not None:
                spans, met = _joined([*spans, *zip(*(map(int, edge) for edge in before), strict=True)]), met.union(known)
            rows.append((len(words), _places(text, spans) if spans else [], sorted(met)))
        return pd.DataFrame(rows, columns=["n_words", "spans", "items"])

    return scan


def find_overlaps(docs: DataFrame, items: DataFrame, window: int = 10, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Find the words of ``docs`` that repeat ``window`` successive words of an item, or a whole shorter item.

    ``docs`` needs ``text``, ``items`` needs ``item_id`` and ``text``. Words are lower-cased (A-Z);
    marks and white space between them don't matter. Returns one row per input row: ``doc`` (a
    struct of all its columns, whatever their names), ``n_words``, ``spans`` (in order and apart:
    ``first`` word, ``last`` word, ``start`` and ``end`` character; ends are exclusive) and
    ``items`` (the ids met, sorted as text). A null or wordless text has no overlap, nor has any
    text when there are no items. Repeated items count once; an item without an id covers words but
    isn't listed. Nothing is shuffled. Items beyond ``block_words`` words take one further pass over
    the texts for each such block.
    """
    context = docs.sparkSession.sparkContext
    none = {name: F.lit(None).cast(kind) for name, kind in (("firsts", "array<int>"), ("lasts", "array<int>"), ("items", "array<string>"))}
    found = docs.select(F.struct("*").alias("doc")).withColumns(none)
    for number, automaton in enumerate(automata(items, window, block_words)):
        if number:
            found = written(found.select("doc", F.col("spans.first").alias("firsts"), F.col("spans.last").alias("lasts"), "items"), "overlaps")
        scan = _scan(context.broadcast(automaton))
        found = found.select("doc", scan(F.col("doc.text").cast("binary"), "firsts", "lasts", "items").alias("overlap")).select("doc", "overlap.*")
    return found


def without_overlaps(found: DataFrame, longest: int = 0, most_covered: float = 0.5) -> DataFrame:
    """The documents of ``find_overlaps`` without what they share with the items, with their own columns.

    Stretches of more than ``longest`` words are cut out of ``text``. Documents of whose words more
    than the share ``most_covered`` lies in such stretches are left out.
    """
    cut = F.filter("spans", lambda span: span["last"] - span["first"] > longest)
    covered = F.aggregate(cut, F.lit(0), lambda total, span: total + span["last"] - span["first"])
    text = F.col("doc.text")
    starts = F.concat(F.array(F.lit(0)), F.transform(cut, lambda span: span["end"]))
    ends = F.concat(F.transform(cut, lambda span: span["start"]), F.array(F.length(text)))
    rest = F.array_join(F.zip_with(starts, ends, lambda start, end: F.substring(text, start + 1, end - start)), "")
    kept = found.where(covered <= most_covered * F.col("n_words"))
    return kept.select(F.col("doc").withField("text", F.when(F.size(cut) > 0, rest).otherwise(text)).alias("doc")).select("doc.*")
