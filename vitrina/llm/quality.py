"""Text quality: gradient-boosted trees over statistics of a document."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64
STATISTICS = 16
_LETTERS = np.array([chr(code).isalpha() or code >= 128 for code in range(256)])


def statistics(text: str | None) -> list[float]:
    """Shares and means that describe a text of any length and language; zeros for an empty one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return [0.0] * STATISTICS
    codes = np.bincount(np.frombuffer(data, np.uint8), minlength=256) / len(data)
    counts = Counter(words)
    lines = data.split(b"\n")
    repeated = sum(map(bytes.__eq__, words, words[1:]))
    letters = codes[_LETTERS].sum()
    return [
        np.log1p(len(words)),
        len(data) / len(words),
        letters,
        codes[65:91].sum() / max(letters, 1e-9),
        codes[48:58].sum(),
        codes[46] + codes[44],
        codes[33:48].sum() + codes[58:65].sum() + codes[91:97].sum() + codes[123:127].sum() - codes[46] - codes[44],
        codes.max(),
        len(counts) / len(words),
        max(counts.values()) / len(words),
        repeated / len(words),
        sum(n for n in counts.values() if n > 3) / len(words),
        np.log1p(len(words) / len(lines)),
        len(set(lines)) / len(lines),
        sum(map(len, counts)) / len(counts),
        sum(len(word) < 4 for word in words) / len(words),
    ]


@dataclass
class Trees:
    """Complete binary trees of one depth, flattened: node ``i`` has the children ``2i+1`` and ``2i+2``."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def scores(self, table: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics; all rows walk a tree together."""
        total, rows = np.full(len(table), self.base), np.arange(len(table))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(table), np.int64)
            while len(node) and node[0] < len(features):
                node = 2 * node + 1 + (table[rows, features[node]] > cuts[node])
            total += leaves[node - len(features)]
        return 1 / (1 + np.exp(-total))


def fit_trees(table: np.ndarray, labels: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15, least: float = 2.0) -> Trees:
    """Boost trees for the log loss; splits are found on histograms of binned statistics.

    ``least`` is both the weight a child must hold and the pull of leaves towards zero. Without
    rows, or with one label only, every score is close to that label's share.
    """
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = Trees(float(np.log(share / (1 - share))), *(np.zeros((trees, 2**depth - 1), kind) for kind in (np.int64, float)), np.zeros((trees, 2**depth)))
    model.cuts[:] = np.inf
    if not len(table):
        return model
    width = table.shape[1]
    edges = np.quantile(table, np.arange(1, BINS) / BINS, axis=0)
    binned = np.stack([np.searchsorted(edges[:, f], table[:, f], "left") for f in range(width)], axis=1)
    total, columns = np.full(len(table), model.base), np.arange(width) * BINS
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(table), np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (width * BINS) + columns + binned).ravel()
            sums = [np.bincount(cell, np.repeat(x, width), count * width * BINS).reshape(count, width, BINS) for x in (slope, weight)]
            left_s, left_w = (np.cumsum(x, axis=2)[:, :, :-1] for x in sums)
            all_s, all_w = (x.sum(axis=2, keepdims=True) for x in sums)
            gain = left_s**2 / (left_w + least) + (all_s - left_s) ** 2 / (all_w - left_w + least) - all_s**2 / (all_w + least)
            gain = np.where((left_w >= least) & (all_w - left_w >= least), gain, 0).reshape(count, -1)
            best = gain.argmax(axis=1)
            feature, at = np.divmod(best, BINS - 1)
            split = gain[np.arange(count), best] > 1e-9
            model.features[tree, first : first + count] = feature
            model.cuts[tree, first : first + count] = np.where(split, edges[at, feature], np.inf)
            node = 2 * node + 1 + (table[np.arange(len(table)), model.features[tree, node]] > model.cuts[tree, node])
        leaf = node - (2**depth - 1)
        model.leaves[tree] = rate * np.bincount(leaf, slope, 2**depth) / (np.bincount(leaf, weight, 2**depth) + least)
        total += model.leaves[tree, leaf]
    return model


def fit_quality(docs: DataFrame, labels: DataFrame, most: int = 20_000) -> Trees:
    """Learn from labelled documents: ``labels`` holds ``doc_id`` and ``quality`` (0 or 1; null: unlabelled).

    At most about ``most`` labelled documents are used, chosen by a hash of ``doc_id``; only their
    statistics reach the driver. This bounds the fit, not what is scored.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    share = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1 << 20)) < share * (1 << 20)).dropDuplicates(["doc_id"])

    @F.pandas_udf("array<double>")
    def described(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(text) for text in texts])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", described("text").alias("table")).toPandas()
    rows = rows.sort_values("doc_id")
    table = np.array(rows["table"].tolist(), float).reshape(-1, STATISTICS)
    return fit_trees(table, rows["quality"].to_numpy(float))


def quality_score(text: Column, model: Trees) -> Column:
    """Probability that a text is of good quality; null and empty texts are scored like one another."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.scores(np.array([statistics(text) for text in texts], float).reshape(-1, STATISTICS)))

    return scored(text)
