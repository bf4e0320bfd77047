"""Vectorised word scans over Arrow text columns.

Texts are scanned as UTF-8 bytes with numpy, many at a time.  A word is a
maximal run of the alphabet's word bytes inside one text; each gets a 64-bit
hash that is the same in every process, so words can be compared across tasks
without moving their letters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECE_BYTES = 4 << 20
PIECE_ROWS = 1 << 15
"""Text and rows handled at once; bounds a task's memory whatever the batch
holds."""

_HASH_BYTES = 1 << 17
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xBF58476D1CE4E5B9)
_VALUES = np.random.Generator(np.random.PCG64(20)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


class Alphabet:
    """Which bytes form words, and how bytes are folded before hashing."""

    def __init__(self, word_bytes: Iterable[int], lower: bool):
        self.fold = np.arange(256, dtype=np.uint8)
        if lower:
            self.fold[65:91] += 32
        allowed = np.zeros(256, bool)
        allowed[list(word_bytes)] = True
        self.word = allowed[self.fold]
        self.values = _VALUES[self.fold]


_BLANKS = {0x20, *range(0x09, 0x0E)}
UNBLANK = Alphabet(set(range(256)) - _BLANKS, lower=False)
"""Words are runs without ASCII white space, taken as written."""
UNBLANK_LOWER = Alphabet(set(range(256)) - _BLANKS, lower=True)
"""The same words with A-Z lower-cased."""
ALPHANUMERIC = Alphabet({*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}, lower=True)
"""Words are runs of ASCII letters and digits and of all non-ASCII characters."""


def _powers(n: int, _kept: dict = {}) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    if _kept.get("n", 0) < n:
        n = max(n, _HASH_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _kept[name] = np.multiply.accumulate(steps)
        _kept["n"] = n
    return _kept["up"], _kept["down"]


def mixed(hashes: np.ndarray) -> np.ndarray:
    """Spread each hash over all 64 bits."""
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One hash for each byte span; spans are in order and don't overlap."""
    out = np.zeros(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        low = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, low + _HASH_BYTES, "right")))
        up, down = _powers(int(ends[j - 1] - low))
        total = np.zeros(ends[j - 1] - low + 1, np.uint64)
        np.cumsum(values[data[low : ends[j - 1]]] * up[: len(total) - 1], out=total[1:])
        at = starts[i:j] - low
        out[i:j] = (total[ends[i:j] - low] - total[at]) * down[np.minimum(at, len(down) - 1)]
        i = j
    return mixed(out)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and each text's offsets; a null
    text is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words:
    """The words of some texts: ``starts``, ``ends`` and ``hashes`` of all
    words in a row; text ``i`` has the words ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, texts: pa.Array, alphabet: Alphabet):
        self.alphabet = alphabet
        self.data, self.offsets = text_bytes(texts)
        inside = alphabet.word[self.data]
        if len(inside):
            cuts = self.offsets[(self.offsets > 0) & (self.offsets < len(inside))]
            begins = inside.copy()
            begins[1:] &= ~inside[:-1]
            begins[cuts] = inside[cuts]
            stops = inside.copy()
            stops[:-1] &= ~inside[1:]
            stops[cuts - 1] = inside[cuts - 1]
            self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        else:
            self.starts = self.ends = np.zeros(0, np.int64)
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)
        self.hashes = span_hashes(self.data, self.starts, self.ends, alphabet.values)

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """A hash for the ``size`` words that start at each word, and whether
        that many follow in the same text."""
        return windows(self.hashes, self.first, size)

    def per_text(self, positions: np.ndarray) -> np.ndarray:
        """How many of these ascending byte positions lie in each text."""
        return np.diff(np.searchsorted(positions, self.offsets))

    def sums(self, flags: np.ndarray) -> np.ndarray:
        """The sum over each text's words."""
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return total[self.first[1:]] - total[self.first[:-1]]


def windows(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """See :meth:`Words.windows`."""
    n = len(hashes)
    out, whole = np.zeros(n, np.uint64), np.zeros(n, bool)
    if n >= size:
        rolled = hashes[: n - size + 1].copy()
        for j in range(1, size):
            rolled *= np.uint64(_BASE)
            rolled += hashes[j : n - size + 1 + j]
        out[: n - size + 1], whole[: n - size + 1] = mixed(rolled), True
        for j in range(1, size):
            before = first[1:] - j
            whole[before[before >= 0]] = False
    return out, whole


def covered(starts: np.ndarray, size: int | np.ndarray, n: int) -> np.ndarray:
    """Which of ``n`` words lie in a window of ``size`` words at ``starts``."""
    edges = np.bincount(starts, minlength=n + 1).astype(np.int64) - np.bincount(starts + size, minlength=n + 1)
    return np.cumsum(edges[:n]) > 0


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def pieces(batch: pa.RecordBatch, texts: int, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in slices of at most ``PIECE_ROWS`` rows with at most
    ``limit`` bytes in column ``texts``, or with one longer text."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(texts)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    i = 0
    while i < len(ends):
        before = ends[i - 1] if i else 0
        j = min(i + PIECE_ROWS, max(i + 1, int(np.searchsorted(ends, before + limit, "right"))))
        yield batch.slice(i, j - i)
        i = j


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with underscores added until no column has it in any case."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(frame: DataFrame, keep: Sequence[str], text: str, fields: str, compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """The columns ``keep`` of each row followed by ``fields`` (as DDL), which
    ``compute`` derives from the texts, a bounded piece at a time.

    Rows keep their number and order within a partition; nothing is shuffled.
    """
    schema = T.StructType([*(frame.schema[c] for c in keep), *T.StructType.fromDDL(fields).fields])
    names, n = schema.names, len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, n):
                yield pa.RecordBatch.from_arrays([*piece.columns[:n], *compute(piece.column(n))], names)

    return frame.select(*(frame[c] for c in keep), frame[text].cast("string").alias(free_name(keep, "scanned"))).mapInArrow(run, schema)


def labelled_sample(labels: DataFrame, key: str, label: str, rows: int) -> DataFrame:
    """At most ``rows`` labelled keys, chosen by a hash of the key, for
    training; rows without a key or label are left out."""
    usable = labels.select(F.col(key), F.col(label).cast("double").alias("label")).dropna()
    return usable.orderBy(F.xxhash64(key), key, "label").limit(rows)
