"""A quality classifier: a factorisation machine over hashed words, structure
statistics and length metadata.

Every feature has a weight and a short vector; each pair of features adds the
product of their vectors.  The sum over all pairs is computed in linear time
as half of (square of the sum - sum of the squares).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.text_stats import SHARES, measure
from jobtrail.llm.words import Words, annotate, labelled_sample

BUCKETS = 1 << 14
LENGTH_BUCKETS = 16
TRAINING_ROWS = 8_000
"""Labelled texts that the machine is fitted on at most."""
_LEVELS = 8


@dataclass
class Machine:
    """``weights`` and ``factors`` have a row for each word bucket, then for
    each level of each statistic, then for each length class.  ``cuts`` part
    the statistics into levels."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray
    cuts: np.ndarray

    def raw(self, features: np.ndarray, values: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and the sums of the vectors."""
        v = self.factors[features] * values[:, None]
        together = np.add.reduceat(v, first[:-1], axis=0)
        apart = np.add.reduceat((v * v).sum(axis=1), first[:-1])
        linear = np.add.reduceat(self.weights[features] * values, first[:-1])
        return self.bias + linear + 0.5 * ((together**2).sum(axis=1) - apart), together


def hashed_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's word buckets, each once: the text, the bucket and its share
    of the text's words."""
    cell = words.owners() * BUCKETS + (words.hashes % np.uint64(BUCKETS)).astype(np.int64)
    cell, times = np.unique(cell, return_counts=True)
    owner = cell // BUCKETS
    return owner, (cell % BUCKETS).astype(np.int32), times / words.counts[owner]


def structure(shares: np.ndarray, sizes: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The features that each text's statistics and length in bytes set: one
    for the level of each statistic and one for the length's power of two."""
    levels = [BUCKETS + k * _LEVELS + np.searchsorted(cuts[k], shares[:, k]) for k in range(len(SHARES))]
    length = np.minimum(np.log2(sizes + 1), LENGTH_BUCKETS - 1).astype(int)
    return np.column_stack([*levels, BUCKETS + len(SHARES) * _LEVELS + length])


def joined(fixed: np.ndarray, owner: np.ndarray, bucket: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts in a row, and each text's first."""
    n, width = fixed.shape
    first = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n) + width)])
    features, values = np.empty(first[-1], np.int32), np.empty(first[-1])
    place = first[:-1, None] + np.arange(width)
    features[place], values[place] = fixed, 1 / width**0.5
    place = np.arange(len(owner)) + (owner + 1) * width
    features[place], values[place] = bucket, share
    return features, values, first


def fit(features: np.ndarray, values: np.ndarray, first: np.ndarray, y: np.ndarray, cuts: np.ndarray, *, rank: int = 8, epochs: int = 6, rate: float = 0.15, decay: float = 1e-5) -> Machine:
    """Minimise the logistic loss by AdaGrad over small batches."""
    random, size = np.random.default_rng(7), BUCKETS + len(SHARES) * _LEVELS + LENGTH_BUCKETS
    out = Machine(float(np.log((y.sum() + 1) / (len(y) - y.sum() + 1))), np.zeros(size), random.normal(0, 0.05, (size, rank)), cuts)
    seen = np.full((size, rank + 1), 1e-4)
    for _ in range(epochs):
        for batch in np.array_split(random.permutation(len(y)), max(1, len(y) // 128)) if len(y) else []:
            sizes = np.diff(first)[batch]
            starts = np.concatenate([[0], np.cumsum(sizes)])
            at = np.arange(starts[-1]) + np.repeat(first[batch] - starts[:-1], sizes)
            f, x = features[at], values[at]
            raw, together = out.raw(f, x, starts)
            error = np.repeat(1 / (1 + np.exp(-raw)) - y[batch], sizes) * x
            slope = np.empty((size, rank + 1))
            slope[:, 0] = np.bincount(f, error, size)
            pull = np.repeat(together, sizes, axis=0) - out.factors[f] * x[:, None]
            for k in range(rank):
                slope[:, k + 1] = np.bincount(f, error * pull[:, k], size)
            slope /= len(batch)
            seen += slope**2
            step = rate * slope / np.sqrt(seen)
            out.weights -= step[:, 0] + decay * out.weights
            out.factors -= step[:, 1:] + decay * out.factors
    return out


def train_classifier(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "quality", rows: int = TRAINING_ROWS) -> Machine:
    """Fit a machine on at most ``rows`` labelled texts, whose hashed words
    (each once, with its share) go to the driver: at most one entry for each
    of the word buckets and text.  Without labelled texts every score is 0.5.
    """
    chosen = F.broadcast(labelled_sample(labels, key, label, rows))
    texts = docs.select(key, text).join(chosen, key)
    fields = "words array<int>, parts array<float>, shares array<double>, bytes bigint"

    def compute(part: pa.Array) -> list[pa.Array]:
        words, _, shares = measure(part)
        owner, bucket, share = hashed_words(words)
        offsets = pa.array(np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (bucket, share.astype(np.float32))]
        return [*lists, pa.array(list(shares), pa.list_(pa.float64())), pa.array(np.diff(words.offsets))]

    sample = annotate(texts, ["label"], text, fields, compute).toPandas()
    if sample.empty:
        return fit(*joined(np.zeros((0, len(SHARES) + 1), int), *np.zeros((3, 0), int)), np.zeros(0), np.zeros((len(SHARES), _LEVELS - 1)))
    shares = np.stack(sample["shares"].to_list())
    cuts = np.quantile(shares, np.linspace(0, 1, _LEVELS + 1)[1:-1], axis=0).T
    owner = np.repeat(np.arange(len(sample)), sample["words"].map(len))
    fixed = structure(shares, sample["bytes"].to_numpy(), cuts)
    return fit(*joined(fixed, owner, np.concatenate(sample["words"].to_list()), np.concatenate(sample["parts"].to_list())), sample["label"].to_numpy(float), cuts)


def score_quality(docs: DataFrame, machine: Machine, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that
    its label is 1.  A null or empty text is scored by its structure alone."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def compute(texts: pa.Array) -> list[pa.Array]:
        words, _, shares = measure(texts)
        fixed = structure(shares, np.diff(words.offsets), shared.value.cuts)
        raw, _ = shared.value.raw(*joined(fixed, *hashed_words(words)))
        return [pa.array(1 / (1 + np.exp(-raw)))]

    return annotate(docs, keep, text, "score double", compute)
