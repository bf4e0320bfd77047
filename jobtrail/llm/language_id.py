"""Language identification with bit-sliced Bloom filters of byte n-grams.

One table serves all languages: a slot holds one bit per language, so one
look-up returns every language whose training texts hold the n-gram often.
A text's n-grams are counted per language, the number expected from false
positives is taken off, and the language with most n-grams left decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.llm.words import free_name, annotate, mixed, text_bytes, pieces

NGRAM = 5
SLOTS = 1 << 20
HASHES = 2
TRAINING_ROWS = 4_000
"""Texts of each language that its filter is learned from, about and at most
in expectation."""
GRAMS = 60_000
"""N-grams kept for each language, the most frequent first; it bounds the
filter's load."""
UNKNOWN = "und"


@dataclass
class Filters:
    """``masks`` has a row for every eight languages and a byte for each slot."""

    languages: list[str]
    masks: np.ndarray
    false_rate: np.ndarray


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all byte n-grams with ASCII and Latin-1 capitals folded,
    and where each text's begin.  N-grams may reach into the next text by less
    than their length; those are left out."""
    low = data.copy()
    low[(data >= 65) & (data <= 90)] |= 32
    if len(data) > 1:
        low[1:][(data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)] |= 32
    n = max(0, len(low) - NGRAM + 1)
    out = np.zeros(n, np.uint64)
    for j in range(NGRAM):
        out = out << np.uint64(8) | low[j : j + n]
    ends = np.maximum(offsets[1:] - NGRAM + 1, offsets[:-1])
    starts = offsets[:-1]
    if len(starts) > 1:
        whole = np.zeros(n + 1, np.int8)
        np.add.at(whole, np.minimum(starts, n), 1)
        np.subtract.at(whole, np.minimum(ends, n), 1)
        out = out[np.cumsum(whole[:n]).astype(bool)]
    sizes = np.maximum(np.minimum(ends, n) - np.minimum(starts, n), 0)
    return mixed(out), np.concatenate([[0], np.cumsum(sizes)])


def _slots(hashes: np.ndarray) -> Iterator[np.ndarray]:
    for k in range(HASHES):
        yield (hashes >> np.uint64(20 * k)) % np.uint64(SLOTS)


def train_filters(docs: DataFrame, *, key: str = "doc_id", text: str = "text", lang: str = "lang", where: Column | None = None, rows: int = TRAINING_ROWS, grams_kept: int = GRAMS) -> Filters:
    """Learn a filter for each language of the rows that fulfil ``where``.

    Texts are chosen by a hash of their key, about ``rows`` of each language;
    rows without a language or text teach nothing.  A filter holds the ``grams_kept``
    n-grams that its language has most.
    """
    usable = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull() & (F.lit(True) if where is None else where))
    known = {r[lang]: r["count"] for r in usable.groupBy(lang).count().orderBy(lang).collect()}
    if not known:
        return Filters([], np.zeros((0, SLOTS), np.uint8), np.zeros(0))
    shares = F.create_map(*(F.lit(x) for name, count in known.items() for x in (name, min(1.0, rows / count))))
    sample = usable.where(F.pmod(F.xxhash64(key), F.lit(1_000_000)) < 1_000_000 * shares[F.col(lang)]).select(F.col(lang).alias("lang"), F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                langs = piece.column(0).to_pylist()
                for name in sorted(set(langs)):
                    texts = piece.filter(pa.array([x == name for x in langs])).column(1)
                    found, times = np.unique(grams(*text_bytes(texts))[0], return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array([name] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(times)], ["lang", "gram", "times"])

    counted = sample.mapInArrow(count, "lang string, gram bigint, times bigint").groupBy("lang", "gram").agg(F.sum("times").alias("times")).where("times > 1")
    languages = sorted(known)
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("times"), "gram"))
    top = counted.withColumn("place", place).where(F.col("place") <= grams_kept).select("lang", "gram").toPandas()
    masks = np.zeros((-(-len(languages) // 8), SLOTS), np.uint8)
    for i, name in enumerate(languages):
        for slots in _slots(top["gram"][top["lang"] == name].to_numpy(np.int64).view(np.uint64)):
            masks[i // 8, slots] |= np.uint8(1 << i % 8)
    loads = np.array([(masks[i // 8] >> i % 8 & 1).mean() for i in range(len(languages))])
    return Filters(languages, masks, loads**HASHES)


def detect(texts: pa.Array, filters: Filters) -> tuple[np.ndarray, np.ndarray]:
    """Each text's best language number and its share of all languages'
    corrected counts; ties go to the first language in order of name."""
    hashes, first = grams(*text_bytes(texts))
    counts = np.zeros((len(texts), len(filters.languages)))
    slots = list(_slots(hashes))
    for plane, masks in enumerate(filters.masks):
        found = masks[slots[0]]
        for more in slots[1:]:
            found &= masks[more]
        for i in range(8 * plane, min(8 * plane + 8, len(filters.languages))):
            at = np.flatnonzero(found & np.uint8(1 << i % 8))
            counts[:, i] = np.diff(np.searchsorted(at, first))
    total = np.diff(first)[:, None]
    counts = np.maximum(counts - total * filters.false_rate, 0) / (1 - filters.false_rate) + 1e-9
    return counts.argmax(axis=1), counts.max(axis=1) / counts.sum(axis=1)


def identify_language(docs: DataFrame, filters: Filters, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document, ``lang_pred`` and ``score``.

    A text that is null or has no letter gets ``und`` and 0, and so does every
    text when no language was learned.
    """
    shared, lettered = docs.sparkSession.sparkContext.broadcast(filters), free_name(docs.columns, "lettered")

    def compute(texts: pa.Array) -> list[pa.Array]:
        if not shared.value.languages:
            return [pa.array([UNKNOWN] * len(texts)), pa.array(np.zeros(len(texts)))]
        best, score = detect(texts, shared.value)
        return [pa.array(np.array(shared.value.languages, object)[best], pa.string()), pa.array(score)]

    flagged = docs.withColumn(lettered, F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)))
    found = annotate(flagged, [*keep, lettered], text, "lang_pred string, score double", compute)
    return found.select(*keep, F.when(F.col(lettered), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col(lettered), F.col("score")).otherwise(0.0).alias("score"))
