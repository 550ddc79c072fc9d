"""Document fingerprints by winnowing: local minima of rolling character hashes."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.llm.hashing import mix, run_hashes

FINGERPRINT = "hashes array<int>, positions array<int>"


def winnowed(text: str | None, gram: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes (32 bits, signed) and positions of the grams that ``text`` keeps.

    Of every ``window`` consecutive grams of ``gram`` code points the one with the smallest hash is
    kept, the rightmost on a tie. A shorter text is one gram, or one window; an empty one has none.
    """
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    if not len(points):
        return np.empty(0, np.int32), np.empty(0, np.int32)
    # Position in the low half, counted down, so that one minimum settles hash and tie.
    hashes = run_hashes(mix(points + np.uint64(1)), min(gram, len(points)))
    least = (hashes >> np.uint64(32) << np.uint64(32)) | (np.uint64(0xFFFFFFFF) - np.arange(len(hashes), dtype=np.uint64))
    window, width = min(window, len(least)), 1
    while width < window:
        step = min(width, window - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    kept = least[np.concatenate(([True], least[1:] != least[:-1]))]
    positions = (np.uint64(0xFFFFFFFF) - (kept & np.uint64(0xFFFFFFFF))).astype(np.int32)
    return (kept >> np.uint64(32)).astype(np.uint32).view(np.int32), positions


def fingerprint(text: Column, gram: int = 8, window: int = 24) -> Column:
    """The fingerprint of a text column: ``hashes`` and ``positions``, in text order.

    Two texts that share ``gram + window - 1`` consecutive characters share at least one hash.
    """

    @F.pandas_udf(FINGERPRINT)
    def winnow(texts: pd.Series) -> pd.DataFrame:
        found = [winnowed(text, gram, window) for text in texts]
        return pd.DataFrame({"hashes": [hashes for hashes, _ in found], "positions": [positions for _, positions in found]})

    return winnow(text)


def likeness(one: Column, other: Column) -> Column:
    """Common hashes over all hashes of two fingerprints, 0 to 1; 1 when both are empty."""
    common = F.size(F.array_intersect(one["hashes"], other["hashes"]))
    every = F.size(F.array_distinct(one["hashes"])) + F.size(F.array_distinct(other["hashes"])) - common
    return F.when(every == 0, 1.0).otherwise(common / every)


def as_text(print_: Column) -> Column:
    """The hashes of a fingerprint as one string, eight hex digits each."""
    return F.array_join(F.transform(print_["hashes"], lambda value: F.lower(F.lpad(F.hex(value.bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))), "")
