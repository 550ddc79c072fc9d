"""Byte-pair tokens of many words at once.

A word's tokens arise by merging neighbouring pieces, always the pair that the vocabulary learned
first. Here every word of a batch makes its next merge in the same numpy step.
"""

from __future__ import annotations

import json

import numpy as np

NEVER = np.int64(1) << 30
END = "</w>"
# Words that merge together; their pieces then stay in a processor's cache.
BATCH = 10_000


def _byte_names() -> list[str]:
    """How byte-level vocabularies write each byte: printable Latin-1 characters as they are, others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte if byte in printable else next(others)) for byte in range(256)]


class WordPieces:
    """The merges of a byte-level vocabulary file whose last pieces end in ``</w>``."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        numbers = model["vocab"]
        merges = [merge.split(" ") if isinstance(merge, str) else merge for merge in model["merges"]]
        self.size = max(numbers.values()) + 1
        pairs = np.array([numbers[a] * self.size + numbers[b] for a, b in merges], np.int64)
        order = np.argsort(pairs)
        self.pairs, self.ranks = np.append(pairs[order], np.iinfo(np.int64).max), np.append(order, NEVER)
        self.merged = np.array([numbers[a + b] for a, b in merges], np.int64)
        self.inner, self.last = (np.array([numbers[name + end] for name in _byte_names()], np.int64) for end in ("", END))
        # Ranks of all pairs of bytes, inside a word and at its end.
        self.starts = np.stack([self._rank(np.repeat(self.inner, 256), np.tile(second, 256)) for second in (self.inner, self.last)]).ravel()

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When the vocabulary learned to merge each pair; ``NEVER`` for other pairs."""
        pair = left * self.size + right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.ranks[at], NEVER)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The tokens of each word, none of them empty, as little-endian unsigned 32-bit numbers."""
        return [ids for at in range(0, len(words), BATCH) for ids in self._encode(words[at : at + BATCH])]

    def _encode(self, words: list[bytes]) -> list[bytes]:
        lengths = np.array([len(word) for word in words], np.int64)
        data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
        word, ends = np.repeat(np.arange(len(words)), lengths), np.cumsum(lengths) - 1
        piece = self.inner[data]
        piece[ends] = self.last[data[ends]]
        # The rank of each piece with the next one of its word.
        at_end = np.zeros(len(data), np.int64)
        at_end[ends - 1] = 1 << 16
        rank = self.starts[at_end + (data << 8) + np.roll(data, -1)]
        rank[ends] = NEVER
        done = []
        while len(word):
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            least = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), first)
            going = (least >> 32) < NEVER
            stays = np.repeat(going, np.diff(np.append(first, len(word))))
            done.append((word[~stays], piece[~stays]))
            # Where each word still merges, counted among the pieces of such words.
            at = (np.cumsum(stays) - 1)[least[going] & 0xFFFFFFFF]
            word, piece, rank = word[stays], piece[stays], rank[stays]
            piece[at] = self.merged[rank[at]]
            has_next, has_before = _followed(word, at + 1), at > 0
            has_before[has_before] = word[at[has_before] - 1] == word[at[has_before]]
            rank[at] = NEVER
            rank[at[has_next]] = self._rank(piece[at[has_next]], piece[at[has_next] + 2])
            rank[at[has_before] - 1] = self._rank(piece[at[has_before] - 1], piece[at[has_before]])
            keep = np.ones(len(word), bool)
            keep[at + 1] = False
            word, piece, rank = word[keep], piece[keep], rank[keep]
        number, piece = (np.concatenate(column) for column in zip(*done, strict=True)) if done else (np.empty(0, np.int64),) * 2
        raw = piece[np.argsort(number, kind="stable")].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.bincount(number, minlength=len(words)))).tolist()]
        return [raw[start:end] for start, end in zip(cuts[:-1], cuts[1:], strict=True)]


def _followed(word: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the piece after each place ``at`` belongs to the same word."""
    inside = at + 1 < len(word)
    inside[inside] = word[at[inside] + 1] == word[at[inside]]
    return inside
