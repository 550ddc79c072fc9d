"""64-bit hashes of character runs and word runs, computed with numpy inside tasks.

All functions are pure and seeded by constants, so every worker computes the same values.
"""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_powers = {"forward": np.ones(1, np.uint64), "inverse": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _ODD)
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


def run_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hash every run of ``length`` consecutive values; empty when there are fewer."""
    count = len(values) - length + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for start in range(length):
        total = total * _ODD + values[start : start + count]
    return mix(total)


def _power_table(length: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["forward"]) < length:
        size = 1 << length.bit_length()
        inverse = pow(int(_ODD), -1, 1 << 64)
        for name, base in (("forward", int(_ODD)), ("inverse", inverse)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps)
    return _powers["forward"], _powers["inverse"]


def word_hashes(text: str) -> np.ndarray:
    """Hash each word of ``text``: runs without ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    space = np.concatenate(([True], _SPACE[data], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    forward, inverse = _power_table(len(data) + 1)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * forward[: len(data)])))
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the word runs of ``text``.

    A text with fewer than ``length`` words gives one hash of all its words; a null text or one
    without words gives none.
    """
    words = word_hashes(text or "")
    if not len(words):
        return words
    return np.unique(run_hashes(words, min(length, len(words))))
