"""Quality rules: fixed limits on document statistics, then gradient-boosted
trees over more of them.

The trees are complete binary trees held in flat numpy node arrays, so that a
batch of texts descends all of them with a few vector operations.  Chosen
statistics have a monotonic effect: more symbols, repetition or repeated lines
never raise a score.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.text_stats import COUNTS, SHARES, columns, measure
from jobtrail.llm.words import annotate, labelled_sample

MIN_WORDS = 50
MAX_REPEATED = 0.5
TRAINING_ROWS = 20_000
"""Labelled texts that the trees are fitted on at most."""
DIRECTIONS = {"symbols": -1, "dup_lines": -1, "repeat_words": -1, "echoes": -1}


@dataclass
class Trees:
    """Node arrays with a row for each tree; the children of node ``i`` are
    ``2 i + 1`` and ``2 i + 2``."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    base: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of statistics."""
        total, rows, inner = np.full(len(x), self.base), np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value):
            node = np.zeros(len(x), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, directions: list[int], *, trees: int = 60, depth: int = 4, rate: float = 0.2, bins: int = 64, penalty: float = 5.0) -> Trees:
    """Boost trees on the logistic loss, splitting at quantiles.

    ``directions`` has 1 or -1 for a feature whose growth may only raise or
    lower the score, else 0.  A split that would break this is not made, and
    later splits below it stay within the middle of its two values.
    """
    rows, width = x.shape
    base = float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T] if rows else []
    binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1) if rows else np.zeros((0, width), int)
    inner, total = 2**depth - 1, np.full(rows, base)
    out = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)), base)
    for tree in range(trees if rows else 0):
        chance = 1 / (1 + np.exp(-total))
        slope, bend = y - chance, chance * (1 - chance)
        node, low, high = np.zeros(rows, np.int64), np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            start, count = 2**level - 1, 2**level
            best = np.full(count, 1e-6)
            middle = np.zeros(count)
            chosen = np.full(count, -1)
            for f in range(width):
                cell = (node - start) * bins + binned[:, f]
                g, h = (np.bincount(cell, w, count * bins).reshape(count, bins).cumsum(axis=1) for w in (slope, bend))
                gain, centre = _gains(g, h, low[start : start + count], high[start : start + count], directions[f], penalty)
                gain[:, len(cuts[f]) :] = -1
                at = gain.argmax(axis=1)
                better = gain[np.arange(count), at] > best
                best[better], chosen[better] = gain[np.arange(count), at][better], f
                middle[better] = centre[np.arange(count), at][better]
                out.feature[tree, start : start + count][better] = f
                out.threshold[tree, start : start + count][better] = cuts[f][at[better]]
            for k in range(count):
                i = start + k
                low[2 * i + 1 : 2 * i + 3], high[2 * i + 1 : 2 * i + 3] = low[i], high[i]
                if chosen[k] >= 0 and (way := directions[chosen[k]]):
                    less, more = (2 * i + 1, 2 * i + 2) if way > 0 else (2 * i + 2, 2 * i + 1)
                    high[less] = low[more] = middle[k]
            node = 2 * node + 1 + (x[np.arange(rows), out.feature[tree][node]] > out.threshold[tree][node])
        g, h = (np.bincount(node - inner, w, inner + 1) for w in (slope, bend))
        out.value[tree] = rate * np.clip(g / (h + penalty), low[inner:], high[inner:])
        total += out.value[tree][node - inner]
    return out


def _gains(g: np.ndarray, h: np.ndarray, low: np.ndarray, high: np.ndarray, way: int, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """What each split gains, -1 where it is not allowed, and the middle of
    its two values."""
    rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
    left, right = (np.clip(a / (b + penalty), low[:, None], high[:, None]) for a, b in ((g, h), (rest_g, rest_h)))
    whole = np.clip(g[:, -1:] / (h[:, -1:] + penalty), low[:, None], high[:, None])
    worth = lambda a, b, v: a * v - 0.5 * (b + penalty) * v * v
    gain = worth(g, h, left) + worth(rest_g, rest_h, right) - worth(g[:, -1:], h[:, -1:], whole)
    return np.where((h < 1) | (rest_h < 1) | (way * (right - left) < 0), -1, gain), (left + right) / 2


def train_rules(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> Trees:
    """Fit the trees on at most ``rows`` labelled texts.

    Without any labelled text the trees are flat and score every text 0.5.
    """
    chosen = F.broadcast(labelled_sample(labels, key, label, rows))
    texts = docs.select(key, text).join(chosen, key)
    sample = annotate(texts, ["label"], text, ", ".join(f"{x} double" for x in SHARES), lambda t: columns(measure(t)[2])).toPandas().to_numpy(float)
    return fit(sample[:, 1:], sample[:, 0], [DIRECTIONS.get(x, 0) for x in SHARES])


def apply_rules(docs: DataFrame, trees: Trees, *, keep: list[str], text: str = "text", verdict: str = "verdict") -> DataFrame:
    """The columns ``keep`` of every document and a struct ``verdict`` with its
    counts, ``base_failed``, the trees' ``score`` and ``kept``.

    A document fails the fixed limits with fewer than 50 words or with over
    half of its words in repeated three-word windows; the rest are kept when
    the trees give them a chance of at least 0.5.  A null or empty text has no
    words, and fails.
    """
    names = [*COUNTS, "base_failed", "score", "kept"]
    kinds = [*["bigint"] * len(COUNTS), "boolean", "double", "boolean"]
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def compute(texts: pa.Array) -> list[pa.Array]:
        _, found, x = measure(texts)
        n_words, repeats = found[:, 0], found[:, COUNTS.index("n_repeat_words")]
        failed, score = (n_words < MIN_WORDS) | (repeats > MAX_REPEATED * n_words), shared.value.score(x)
        values = [*columns(found), pa.array(failed), pa.array(score), pa.array(~failed & (score >= 0.5))]
        return [pa.StructArray.from_arrays(values, names)]

    return annotate(docs, keep, text, f"{verdict} struct<{','.join(map(':'.join, zip(names, kinds)))}>", compute)
