"""Packing token sequences: vector bin packing by the dot-product rule."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from struct import pack as pack_ids

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from vitrina.llm.word_pieces import WordPieces

END = 2
# Pieces that wait in a task to be placed together.
WAITING = 4096
# A sequence counts as full when no more than this share of it is free.
SLACK = 0.005
# Words remembered in each of two halves; when the newer one is full, the older one is dropped.
CACHED_WORDS = 250_000
# Words put together from pieces here: so many letters of Western alphabets, and marks after them.
LONGEST_STEM = 64
PARTS = re.compile(r"^(?:([a-zß-öø-ÿ]{1,64})([!-/:-@\[-`{-~]*)|.+)$", re.MULTILINE)
PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, documents or parts of them, and tokens that bear loss."""

    tokens: int = 4096
    segments: int = 512
    loss_tokens: int = 4096


class Encoder:
    """Token ids of texts, with words encoded once and remembered.

    For byte-level vocabularies that drop white space and keep letters apart from marks, so that a
    text's ids are those of its words in turn.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer, self.pieces = Tokenizer.from_file(path), WordPieces(path)
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Little-endian 32-bit ids of each text, without an end mark."""
        split = [(text or "").encode().lower().split() for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known, self.older = {}, self.known
        new = set().union(*split).difference(self.known)
        again = {word: self.older[word] for word in new if word in self.older}
        self.known.update(again)
        self._learn(list(new.difference(again)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4") for words in split]

    def _learn(self, words: list[bytes]) -> None:
        """Encode new words: letters with marks after them by their pieces, all others by the tokenizer."""
        plain = [word for word in words if word.isalpha() and len(word) <= LONGEST_STEM]
        others = list(set(words).difference(plain))
        lowered = b"\n".join(others).decode().lower()
        parts = list(zip(others, PARTS.findall(lowered), strict=True)) if others else []
        marked = [(word, stem.encode(), tail) for word, (stem, tail) in parts if stem]
        ends = self._tokens(list({tail for _, _, tail in marked}))
        self.known.update(zip(plain, self.pieces.encode(plain), strict=True))
        stems = self.pieces.encode([stem for _, stem, _ in marked])
        self.known.update((word, ids + ends[tail]) for (word, _, tail), ids in zip(marked, stems, strict=True))
        whole = self._tokens([word.decode() for word, (stem, _) in parts if not stem])
        self.known.update((text.encode(), ids) for text, ids in whole.items())

    def _tokens(self, texts: list[str]) -> dict[str, bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return {text: pack_ids(f"<{len(one.ids)}I", *one.ids) for text, one in zip(texts, found, strict=True)}


def place(sizes: np.ndarray, limits: np.ndarray) -> list[list[int]]:
    """Group items so that no group's sum exceeds ``limits`` in any dimension.

    ``sizes`` has one row per item and fits ``limits``. Each group takes, again and again, the item
    that fits and whose size has the largest dot product with the room left: the item that uses most
    of what is plentiful. Items of equal size are one kind, so the work follows the number of kinds.
    """
    kinds, kind = np.unique(sizes, axis=0, return_inverse=True)
    members = np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(np.bincount(kind.ravel(), minlength=len(kinds)))[:-1]) if len(sizes) else []
    left = np.array([len(items) for items in members], np.int64)
    scaled, columns, groups = kinds / limits, list(kinds.T.copy()), []
    while left.any():
        room, group = limits.astype(np.int64), []
        while True:
            fits = left > 0
            for column, free in zip(columns, room, strict=True):
                fits &= column <= free
            if not fits.any():
                break
            best = int(np.where(fits, scaled @ (room / limits), -1.0).argmax())
            times = min(int(left[best]), int((room[kinds[best] > 0] // kinds[best][kinds[best] > 0]).min()))
            taken = members[best][len(members[best]) - left[best] :][:times]
            group += taken.tolist()
            room = room - times * kinds[best]
            left[best] -= times
        groups.append(group)
    return groups


def room(group: list[tuple], limits: Limits) -> int:
    """Tokens that one more piece may bring to a group of pieces."""
    if len(group) >= limits.segments:
        return 0
    used = sum(len(piece[2]) for piece in group)
    return min(limits.tokens - used, limits.loss_tokens - used + len(group) + 1)


def fill(groups: list[list[tuple]], limits: Limits) -> list[list[tuple]]:
    """Fill the fullest groups with the pieces of the emptiest, cutting a piece where it exceeds the room."""
    groups = sorted(groups, key=lambda group: room(group, limits))
    at = 0
    while at < len(groups) - 1:
        free = room(groups[at], limits)
        if free <= SLACK * limits.tokens:
            at += 1
            continue
        doc_id, start, ids, total = groups[-1].pop()
        groups[at].append((doc_id, start, ids[:free], total))
        if len(ids) > free:
            groups[-1].append((doc_id, start + free, ids[free:], total))
        elif not groups[-1]:
            groups.pop()
    return groups


def pack(docs: DataFrame, tokenizer: str, limits: Limits = Limits()) -> DataFrame:
    """Tokenise documents and pack them into sequences of at most ``limits.tokens`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, a null text counts as empty.
    Every document ends with the id 2. Longer documents are cut into full sequences; what remains
    of each is one piece, placed with others under all limits at once, and cut again where most
    sequences would keep room otherwise. The first token of a piece bears no loss. Each task packs the rows it reads, in the order it reads them, so nothing is
    shuffled and a repeated task gives the same sequences; its last few sequences may be short.
    Returns one row per piece: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``sequence_id``,
    ``offset`` and ``ids`` (little-endian unsigned 32-bit). ``tokenizer`` is a path on the machine
    that calls this and on the workers; its vocabulary drops white space.
    """
    bounds = np.array([limits.tokens, limits.segments, limits.loss_tokens])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, waiting, number = _encoder(tokenizer), [], TaskContext.get().partitionId() << 40

        def rows(groups: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for group in groups:
                offset = 0
                for doc_id, start, ids, total in group:
                    out.append((doc_id, start, len(ids), total, number, offset, ids.tobytes()))
                    offset += len(ids)
                number += 1
            names = [column.split()[0] for column in PIECES.split(", ")]
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*out, strict=True), kinds, strict=True)], names=names)

        def settle(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal waiting
            sizes = np.array([(len(piece[2]), 1, len(piece[2]) - 1) for piece in waiting], np.int64).reshape(-1, 3)
            groups = [[waiting[item] for item in group] for group in place(sizes, bounds)]
            full = [room(group, limits) <= SLACK * limits.tokens for group in groups]
            # Groups with room wait for the next pieces. Where most have room, whole pieces don't fit together.
            if sum(full) < len(full) / 2:
                groups = fill(groups, limits)
                full = [room(group, limits) <= SLACK * limits.tokens for group in groups]
            if last:
                full = [True] * len(groups)
            waiting = [piece for group, done in zip(groups, full, strict=True) if not done for piece in group]
            if any(full):
                yield rows([group for group, done in zip(groups, full, strict=True) if done])

        for batch in batches:
            for part in (batch.slice(at, 500) for at in range(0, batch.num_rows, 500)):
                whole = []
                for doc_id, ids in zip(part.column(0).to_pylist(), encoder.encode(part.column(1).to_pylist()), strict=True):
                    ids = np.append(ids, np.array([END], "<u4"))
                    cuts = range(0, len(ids), piece_length)
                    pieces = [(doc_id, start, ids[start : start + piece_length], len(ids)) for start in cuts]
                    whole += [[piece] for piece in pieces if len(piece[2]) == piece_length]
                    waiting += [piece for piece in pieces if len(piece[2]) < piece_length]
                if whole:
                    yield rows(whole)
                if len(waiting) >= WAITING:
                    yield from settle(last=False)
        if waiting:
            yield from settle(last=True)

    piece_length = min(limits.tokens, limits.loss_tokens + 1)
    return docs.select("doc_id", "text").mapInArrow(packed, PIECES)


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder per worker process, so that later tasks find common words encoded."""
    return Encoder(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
