"""How likely a text is, over all the ways to cut it into pieces.

A language model whose words are spelled with the pieces of an existing subword
vocabulary.  All segmentations of a word form a lattice; a forward recursion in
log space adds up their probabilities, so no single segmentation is chosen.
Words of the training texts are pieces too, weighted by how often they occur.

A text's tokens are its words, with A-Z lower-cased, and one end.  With ``c``
occurrences of a token among ``N`` training tokens of ``V`` kinds, and ``p`` from
the vocabulary's lattice, its probability is ``(c + (V + 1) p) / (N + V + 1)``.
Words are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.llm.words import UNBLANK_LOWER, Words, free_name, mixed, pieces
from jobtrail.storage import stored

WORD_START = 0xFF
"""Stands before each word; no UTF-8 text has this byte."""

END = 0
"""Stands for the end of a text where tokens are given as hashes."""

FREQUENT = 1 << 19
"""The most words whose counts every task gets (8 MB).  The counts of all other
words are joined, and no such word is frequent enough to overload a task."""

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LATTICE_BYTES = 1 << 17
LN_10 = float(np.log(10))


class Lattice:
    """Adds up the probabilities of all segmentations of a word.

    ``weights`` has a positive number for each piece, as bytes; those that begin
    words start with ``WORD_START``.  Every single byte is a piece as well, with
    the least weight, so that anything can be spelled.
    """

    def __init__(self, weights: Mapping[bytes, float]):
        least = min(weights.values(), default=1.0)
        spelled = {bytes([b]): least for b in range(256)}
        for piece, weight in weights.items():
            spelled[piece] = weight + spelled.get(piece, 0.0)
        total = sum(spelled.values())
        self.end = float(np.log(least / total))
        self.by_length = []
        for length in range(1, max(map(len, spelled)) + 1):
            same = [p for p in spelled if len(p) == length]
            values = rolled = np.frombuffer(b"".join(same), np.uint8).astype(np.uint64)
            for n in range(2, length + 1 if same else 0):
                rolled = self._longer(rolled, values, n)
            hashes = mixed(rolled[::length])
            order = np.argsort(hashes)
            near = np.zeros(1 << 16, bool)
            near[hashes >> np.uint64(48)] = True
            self.by_length.append((hashes[order], np.log(np.array([spelled[p] for p in same]) / total)[order], near))

    @classmethod
    def from_file(cls, path: str) -> Lattice:
        """The pieces and scores of a SentencePiece model.

        Scores are log probabilities.  A vocabulary of merges has ranks instead,
        which are negative whole numbers; its pieces are weighted by Zipf's law.
        """
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        scores = np.array([model.get_score(i) for i in plain])
        weights = 1 / (1 - scores) if (scores == np.round(scores)).all() else np.exp(scores)
        texts = (model.id_to_piece(i) for i in plain)
        return cls({(bytes([WORD_START]) if t[0] == "▁" else b"") + t.removeprefix("▁").encode(): float(w) for t, w in zip(texts, weights) if "▁" not in t[1:]})

    @staticmethod
    def _longer(rolled: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
        """Hashes of the ``n`` bytes from each position on, from those of one less."""
        return rolled[: len(values) - n + 1] * _STEP + values[n - 1 :]

    def log_probabilities(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The natural logarithm of each word's probability."""
        out = np.zeros(len(starts))
        order = np.argsort(starts - ends, kind="stable")
        room = np.cumsum((ends - starts)[order] + 2)
        i = 0
        while i < len(order):
            j = max(i + 1, int(np.searchsorted(room, (room[i - 1] if i else 0) + _LATTICE_BYTES, "right")))
            out[order[i:j]] = self._forward(data, starts[order[i:j]], ends[order[i:j]])
            i = j
        return out

    def _forward(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Words come longest first.  They are laid out with a byte between
        them, so that each position has room for its logarithm."""
        sizes = ends - starts + 1
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        letters = np.zeros(int(first[-1] + sizes[-1] + 1), np.uint64)
        letters[first] = WORD_START
        within = np.arange(int((sizes - 1).sum())) - np.repeat(np.cumsum(sizes - 1) - sizes + 1, sizes - 1)
        letters[np.repeat(first + 1, sizes - 1) + within] = data[np.repeat(starts, sizes - 1) + within]

        longest = min(len(self.by_length), int(sizes[0]))
        edges = np.full((longest, len(letters)), -np.inf)
        rolled = letters
        for n in range(1, longest + 1):
            if n > 1:
                rolled = self._longer(rolled, letters, n)
            known, scores, near = self.by_length[n - 1]
            if len(known):
                hashes = mixed(rolled)
                at = np.flatnonzero(near[hashes >> np.uint64(48)])
                found = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
                same = known[found] == hashes[at]
                edges[n - 1, at[same]] = scores[found[same]]

        reached = np.full(len(letters), -np.inf)
        reached[first] = 0.0
        active = len(sizes) - np.searchsorted(sizes[::-1], np.arange(1, sizes[0] + 1))
        for t in range(1, int(sizes[0]) + 1):
            to = first[: active[t - 1]] + t
            lengths = np.arange(1, min(t, longest) + 1)[:, None]
            ways = reached[to - lengths] + edges[lengths - 1, to - lengths]
            best = ways.max(axis=0)
            reached[to] = best + np.log(np.exp(ways - best).sum(axis=0))
        return reached[first + sizes]


@dataclass
class LanguageModel:
    """What the training texts teach: ``counts`` of every token (``token``, ``n``),
    ``total`` tokens of ``kinds`` kinds, ``ends`` among them, and the ``frequent``
    ones with their counts."""

    lattice: Lattice
    counts: DataFrame
    total: int
    kinds: int
    ends: int
    frequent: np.ndarray
    frequent_counts: np.ndarray


def train_model(docs: DataFrame, lattice: Lattice, where: Column | None = None, text: str = "text", frequent: int = FREQUENT) -> LanguageModel:
    """Count the tokens of all documents, or of those ``where`` a condition holds.
    A null text has none but its end."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 0):
                tokens, n = np.unique(Words(piece.column(0), UNBLANK_LOWER).hashes, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.append(tokens, np.uint64(END)).view(np.int64)), pa.array(np.append(n, piece.num_rows))], ["token", "n"])

    chosen = docs if where is None else docs.where(where)
    found = chosen.select(chosen[text].cast("string").alias("text")).mapInArrow(count, "token bigint, n bigint")
    counts = stored(found.groupBy("token").agg(F.sum("n").alias("n")), "token_counts")
    # Counts in steps of a twelfth of an octave: a few hundred rows at most.
    step = F.floor(12 * F.log2("n"))
    steps = sorted((tuple(r) for r in counts.groupBy(step).agg(F.count(F.lit(1)), F.sum("n"), F.sum(F.when(F.col("token") == END, F.col("n")).otherwise(0))).collect()), reverse=True)
    kinds, total, ends = (sum(r[i] for r in steps) for i in (1, 2, 3))
    lowest, room = None, frequent
    for at, n, *_ in steps:
        room -= n
        if room < 0:
            break
        lowest = at
    top = counts.where(step >= lowest if lowest is not None else F.lit(False)).toPandas()
    tokens = top["token"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(tokens)
    return LanguageModel(lattice, counts, total, kinds, ends, tokens[order], top["n"].to_numpy(np.float64)[order])


def score_texts(docs: DataFrame, model: LanguageModel, keep: Sequence[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` and a struct ``likelihood``: the text's ``n_tokens``,
    those ``n_known`` from training, its log10 probability ``score``, the same
    from the ``lattice`` alone, and ``base_score``, where each token counts once
    more than in training and nothing is known of spelling.

    A null text is empty.
    """
    lattice, frequent, counts, mass = model.lattice, model.frequent, model.frequent_counts, model.kinds + 1.0
    if not len(frequent):  # one that no word is
        frequent, counts = np.zeros(1, np.uint64), np.zeros(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                words = Words(piece.column(1), UNBLANK_LOWER)
                kinds, where, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                chance = lattice.log_probabilities(words.alphabet.fold[words.data], words.starts[where], words.ends[where])
                at = np.minimum(np.searchsorted(frequent, kinds), len(frequent) - 1)
                known = frequent[at] == kinds
                n = np.where(known, counts[at], 1.0)
                owners, size = words.owners(), max(len(kinds), 1)

                def total(values: np.ndarray) -> pa.Array:
                    return pa.array(np.bincount(owners, values[which], piece.num_rows).astype(float))

                # The other words of each text, once each with how often it has them.
                rare = ~known[which]
                pairs, times = np.unique(owners[rare] * size + which[rare], return_counts=True)
                others = pa.StructArray.from_arrays([pa.array(kinds[pairs % size].view(np.int64)), pa.array(times), pa.array(chance[pairs % size])], ["token", "times", "chance"])
                ends = np.searchsorted(pairs, np.arange(piece.num_rows + 1) * size)
                yield pa.RecordBatch.from_arrays([
                    piece.column(0), pa.array(words.counts), total(known).cast(pa.int64()),
                    total(known * np.log10(n + 1)), total(known * np.log10(n + mass * np.exp(chance))), total(chance / LN_10),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), others)], schema.names)

    row = free_name(keep, "row")
    kept = docs.select(F.struct(F.monotonically_increasing_id().alias(row), *(docs[c] for c in keep)).alias("kept"), docs[text].cast("string").alias("text"))
    schema = T.StructType([kept.schema["kept"], *T.StructType.fromDDL(
        "n_tokens bigint, known bigint, base double, score double, lattice double, rare array<struct<token: bigint, times: bigint, chance: double>>")])
    scored = stored(kept.mapInArrow(run, schema), "scored_texts").withColumn("row", F.col("kept")[row])

    rare = scored.select("row", F.explode("rare").alias("word")).select("row", "word.*").join(model.counts, "token", "left")
    times, n = F.col("times"), F.col("n")
    more = rare.groupBy("row").agg(
        F.sum(F.when(n > 0, times).otherwise(0)).alias("more_known"),
        F.sum(times * F.coalesce(F.log10(n + 1), F.lit(0.0))).alias("more_base"),
        # An unknown word's chance may be too small for a double.
        F.sum(times * F.coalesce(F.log10(n + mass * F.exp("chance")), F.col("chance") / LN_10 + float(np.log10(mass)))).alias("more_score"))
    tokens = F.col("n_tokens") + 1

    def whole(column: str, at_end: float) -> Column:
        return F.col(column) + F.coalesce(f"more_{column}", F.lit(0)) + at_end

    shared = tokens * float(np.log10(model.total + mass))
    likelihood = F.struct(
        tokens.alias("n_tokens"), whole("known", int(model.ends > 0)).alias("n_known"),
        (whole("base", float(np.log10(model.ends + 1))) - shared).alias("base_score"),
        (whole("score", float(np.log10(model.ends + mass * np.exp(lattice.end)))) - shared).alias("score"),
        (F.col("lattice") + lattice.end / LN_10).alias("lattice"))
    return scored.drop("rare").join(more, "row", "left").select(*(F.col("kept")[c].alias(c) for c in keep), likelihood.alias(free_name(keep, "likelihood")))
