"""Language identification with unigram piece models, summed over all segmentations.

All languages share the pieces of one public vocabulary and differ in the pieces' probabilities. The
probability of a word is the sum over every way to cut it into pieces, found by a forward pass.
"""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Python counts numbers like ½ and Ⅷ among the word characters; they are no letters.
NUMBERS = "".join(char for char in map(chr, range(0xAA, 0x20000)) if char.isnumeric() and not char.isalpha())
WORDS = re.compile(rf"[^\W\d_{NUMBERS}]+")
# The same with such numbers among the letters, which is many times faster to find.
RUNS = re.compile(r"[^\W\d_]+")
# Longer words are scored in blocks of so many characters, which bounds the memory of one word.
BLOCK = 2000
# For the fit, longer words count as several.
LONGEST_FITTED = 200
# Each character's share is scaled by this factor in every language, which cancels out.
SCALE = 16.0
# After so many characters a word's sums are counted in a new unit, so that they stay within range.
UNIT_LENGTH = 16
CACHED_WORDS = 500_000


def read_pieces(path: str) -> list[str]:
    """The letter pieces of a sentencepiece vocabulary, lower-cased; a leading space is ``^``."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = (model.id_to_piece(number).replace("▁", "^").lower() for number in range(model.get_piece_size()))
    return sorted({piece for piece in pieces if piece.removeprefix("^").isalpha()})


@dataclass
class PieceModel:
    """Piece probabilities: one row per piece, a last row for any other character, one column per language."""

    languages: list[str]
    table: PieceTable
    chances: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)
    cache: dict[str, int] = field(default_factory=dict)
    known: list[np.ndarray] = field(default_factory=list)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"cache": {}, "known": []}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Log-probabilities of words, one column per language; common words are remembered."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
            self.known.clear()
        new = [word for word in dict.fromkeys(words) if word not in self.cache]
        if new:
            start = len(self.cache)
            self.cache.update(zip(new, range(start, start + len(new)), strict=True))
            short = [word if len(word) <= BLOCK else "" for word in new]
            _, whole, units = forward(lat := lattice(short, self.table), self.chances)
            scores = np.log(whole) + units[lat.first + lat.lengths]
            for number, word in enumerate(new):
                if len(word) > BLOCK:
                    scores[number] = long_word_score(word, self.table, self.chances)
            self.known = [np.concatenate([*self.known, scores])]
        return self.known[0][np.fromiter(map(self.cache.__getitem__, words), np.int64, len(words))]


@dataclass
class Lattice:
    """Every piece of every word, ordered by end: word number, start, end and piece number."""

    word: np.ndarray
    start: np.ndarray
    end: np.ndarray
    piece: np.ndarray
    lengths: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Where each word begins in a list of the positions of all words, ends included."""
        return np.cumsum(self.lengths + 1) - self.lengths - 1


def _codes(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)


class PieceTable:
    """Finds pieces of a vocabulary by the hash of their characters."""

    def __init__(self, pieces: list[str]) -> None:
        hashes = np.zeros(len(pieces), np.uint64)
        self.longest = max(map(len, pieces), default=1)
        for length in sorted({len(piece) for piece in pieces}):
            some = np.array([number for number, piece in enumerate(pieces) if len(piece) == length])
            codes = _codes([pieces[number] for number in some]).reshape(-1, length)
            for column in codes.T:
                hashes[some] = _grown(hashes[some], column)
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]

    def __len__(self) -> int:
        return len(self.numbers)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Piece numbers, -1 where there is no such piece."""
        if not len(self):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)


def _grown(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (hashes ^ codes) * np.uint64(0x9E3779B97F4A7C15) ^ (hashes >> np.uint64(29))


def lattice(words: list[str], table: PieceTable, mark: str = "^") -> Lattice:
    """Find all pieces in all words at once, one piece length after the other; ``mark`` begins each word."""
    lengths = np.array([len(mark) + len(word) for word in words], np.int64)
    codes = _codes([mark + word for word in words])
    word = np.repeat(np.arange(len(words)), lengths)
    start = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at, hashes, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
    for length in range(1, table.longest + 1):
        inside = start[at] + length <= lengths[word[at]]
        at = at[inside]
        hashes = _grown(hashes[inside], codes[at + length - 1])
        piece = table.find(hashes)
        if length == 1:
            piece = np.where(piece < 0, len(table), piece)
        hit = piece >= 0
        found.append((word[at[hit]], start[at[hit]], start[at[hit]] + length, piece[hit]))
    spans = [np.concatenate(column) for column in zip(*found, strict=True)]
    order = np.lexsort((spans[0], spans[2]))
    return Lattice(*(column[order] for column in spans), lengths)


def forward(lat: Lattice, chances: np.ndarray, begun: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sums over all segmentations up to each position, those of the whole words, and the units' logarithms.

    Positions are those of ``Lattice.first``. The sum at a position is counted in a unit of its own,
    which is 1 in words of fewer than ``UNIT_LENGTH`` characters. ``begun`` gives the sums at the first
    positions of a single word whose beginning was summed before.
    """
    first = lat.first
    sums = np.zeros((int((lat.lengths + 1).sum()), chances.shape[1]))
    sums[first] = 1.0
    if begun is not None:
        sums[: len(begun)] = begun
    units = np.zeros_like(sums)
    longest, reach = int(lat.lengths.max(initial=0)), int((lat.end - lat.start).max(initial=1))
    bounds = np.searchsorted(lat.end, np.arange(1, longest + 2))
    for end in range(1 if begun is None else len(begun), longest + 1):
        part = slice(bounds[end - 1], bounds[end])
        word, start = lat.word[part], lat.start[part]
        if not len(word):
            continue
        terms = sums[first[word] + start] * chances[lat.piece[part]] * (SCALE ** (end - start))[:, None]
        new = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
        here = first[word[new]] + end
        sums[here] = np.add.reduceat(terms, new)
        units[here] = units[here - 1]
        if end % max(UNIT_LENGTH, reach) == 0:
            # All positions where a later piece may start change to the new unit.
            near, unit = here[:, None] - np.arange(reach), sums[here][:, None]
            sums[near] /= unit
            units[near] += np.log(unit)
    return sums, sums[first + lat.lengths], units


def backward(lat: Lattice, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As ``forward``, with positions counted from the end of each word."""
    flipped = Lattice(lat.word, lat.lengths[lat.word] - lat.end, lat.lengths[lat.word] - lat.start, lat.piece, lat.lengths)
    order = np.lexsort((flipped.word, flipped.end))
    flipped = Lattice(*(getattr(flipped, name)[order] for name in ("word", "start", "end", "piece")), lat.lengths)
    return forward(flipped, chances)


def long_word_score(word: str, table: PieceTable, chances: np.ndarray) -> np.ndarray:
    """Log-probabilities of one word, block by block.

    Pieces may begin in one block and end in the next, so each block hands over the sums at its last
    positions, as many as the longest piece has characters.
    """
    word, begun, unit = "^" + word, np.ones((1, chances.shape[1])), np.zeros(chances.shape[1])
    for end in range(BLOCK, len(word) + BLOCK, BLOCK):
        start = end - BLOCK - (len(begun) - 1)
        sums, _, units = forward(lattice([word[start:end]], table, ""), chances, begun)
        unit += units[-1]
        last = slice(-min(len(sums), table.longest + 1), None)
        begun = sums[last] * np.exp(units[last] - units[-1])
    return np.log(begun[-1]) + unit


def parts(word: str) -> list[str]:
    """The word itself, or its parts if it is longer than ``LONGEST_FITTED``."""
    return [word[at : at + LONGEST_FITTED] for at in range(0, len(word), LONGEST_FITTED)]


def fit_pieces(counts: dict[str, dict[str, int]], pieces: list[str], passes: int = 3, floor: float = 1e-7) -> PieceModel:
    """Estimate piece probabilities of each language from its word counts by expectation maximisation."""
    languages, table = sorted(counts), PieceTable(pieces)
    columns = []
    for language in languages:
        counted: Counter[str] = Counter()
        for word, count in counts[language].items():
            for part in parts(word):
                counted[part] += count
        words, weights = list(counted), np.array(list(counted.values()), float)
        chances = np.full((len(pieces) + 1, 1), 1.0 / (len(pieces) + 1))
        lat = lattice(words, table)
        first = lat.first[lat.word]
        last = first + lat.lengths[lat.word]
        for _ in range(passes if words else 0):
            ahead, behind = (np.log(sums[:, 0]) + units[:, 0] for sums, _, units in (forward(lat, chances), backward(lat, chances)))
            share = ahead[first + lat.start] + behind[last - lat.end] - ahead[last]
            share = np.exp(share + np.log(chances[lat.piece, 0] * SCALE ** (lat.end - lat.start)))
            expected = np.bincount(lat.piece, share * weights[lat.word], len(pieces) + 1)
            chances = (expected / expected.sum() + floor)[:, None]
            chances /= chances.sum()
        columns.append(chances)
    return PieceModel(languages, table, np.concatenate(columns, axis=1) if columns else np.empty((len(pieces) + 1, 0)))


def fit_languages(docs: DataFrame, vocabulary: str, most: int = 400) -> PieceModel:
    """Learn the languages named in ``docs`` (``doc_id``, ``text``, ``lang``; null: not used).

    Of each language about ``most`` documents are read, chosen by a hash of ``doc_id``; their word
    counts reach the driver. This bounds the fit, not what is predicted.
    """
    named = docs.where("lang is not null")
    shares = named.groupBy("lang").agg(F.least(F.lit(1.0), most / F.count(F.lit(1))).alias("share"))
    chosen = named.select("doc_id", "text", "lang").join(F.broadcast(shares), "lang")
    chosen = chosen.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"), 1))
    counts: dict[str, dict[str, int]] = {row["lang"]: {} for row in shares.select("lang").collect()}
    for row in chosen.select("lang", words.alias("word")).groupBy("lang", "word").count().orderBy("lang", "word").toLocalIterator():
        counts[row["lang"]][row["word"]] = row["count"]
    return fit_pieces(counts, read_pieces(vocabulary))


def predicted_language(text: Column, model: PieceModel) -> Column:
    """``lang_pred`` and its probability ``score`` among the learned languages, from the whole text.

    A text without a letter, a null text, and any text when no language was learned give ``und``, 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        warm = _warmed(model)
        for texts in batches:
            found = [row for at in range(0, len(texts), 500) for row in judged(texts.iloc[at : at + 500], warm)]
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict(text)


_warm: dict[str, PieceModel] = {}


def _warmed(model: PieceModel) -> PieceModel:
    """The worker's own copy of ``model``, whose words earlier tasks have scored."""
    if model.key not in _warm:
        _warm.clear()
        _warm[model.key] = model
    return _warm[model.key]


def letter_words(text: str) -> list[str]:
    """All runs of letters; only runs with numbers like ½ are cut at them, character by character."""
    return [word for run in RUNS.findall(text) for word in ([run] if run.isalpha() else WORDS.findall(run))]


def judged(texts: Iterable[str | None], model: PieceModel) -> list[tuple[str, float]]:
    """The likeliest language of each text and its probability."""
    split = [letter_words((text or "").lower()) for text in texts]
    found = [("und", 0.0)] * len(split)
    filled = [number for number, words in enumerate(split) if words]
    if not filled or not model.languages:
        return found
    starts = np.cumsum([0, *(len(split[number]) for number in filled)])[:-1]
    totals = np.add.reduceat(model.word_scores([word for words in split for word in words]), starts)
    chances = np.exp(totals - totals.max(axis=1, keepdims=True))
    chances /= chances.sum(axis=1, keepdims=True)
    for number, row in zip(filled, chances, strict=True):
        found[number] = (model.languages[row.argmax()], float(row.max()))
    return found


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
