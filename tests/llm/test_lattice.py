"""The subword lattice model against sums over every segmentation."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from jobtrail.llm.lattice_model import Lattice, score_texts, train_model
from tests.llm.brute import UNBLANK

# Made-up pieces; ``\xff`` begins a word.
PIECES = {b"\xff": 2.0, b"\xffa": 3.0, b"a": 1.0, b"b": 2.0, b"ab": 4.0, b"ba": 0.5, b"aba": 1.5, "é".encode(): 1.0}


def plain_chance(word: bytes) -> float:
    """The probability of all segmentations, each followed to its end."""
    least = min(PIECES.values())
    weights = Counter({bytes([b]): least for b in range(256)})
    weights.update(PIECES)
    total = sum(weights.values())

    def rest(left: bytes) -> float:
        return 1.0 if not left else sum(weights[left[:n]] / total * rest(left[n:]) for n in range(1, min(len(left), 3) + 1) if left[:n] in weights)

    return rest(b"\xff" + word)


def test_all_segmentations_count():
    words = ["a", "b", "abab", "ababab", "é", "zé", "aaaaaaa", "\x00"]
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    found = Lattice(PIECES).log_probabilities(data, np.concatenate([[0], ends[:-1]]), ends)
    assert np.allclose(found, [math.log(plain_chance(w.encode())) for w in words])


@pytest.mark.parametrize("frequent", [0, 2, 1 << 19])
def test_scores_equal_plain_sums(spark, frequent):
    # Made-up texts: null, empty, repeated, in upper case, without letters.
    texts = ["a ab ab", "AB ba\nab", None, "", "  ", "é zé", "b b b", "a ab ab", "abab a b" * 3, "new b"]
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "likelihood bigint, text string, row bigint")
    learned = [UNBLANK.findall((t or "").lower()) for t in texts[:6]]
    counts = Counter(w for words in learned for w in [*words, None])
    model = train_model(docs, Lattice(PIECES), where=docs["row"] < 6, frequent=frequent)
    total, mass, end = sum(counts.values()), len(counts) + 1, math.exp(model.lattice.end)
    rows = score_texts(docs, model, keep=["likelihood", "row"]).collect()
    assert len(rows) == len(texts) and model.total == total
    for row in rows:
        words = [*UNBLANK.findall((texts[row["row"]] or "").lower()), None]
        chance = {w: end if w is None else plain_chance(w.encode()) for w in words}
        found = row["likelihood_"]
        assert (found["n_tokens"], found["n_known"]) == (len(words), sum(w in counts for w in words))
        assert found["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + mass)) for w in words))
        assert found["score"] == pytest.approx(sum(math.log10((counts[w] + mass * chance[w]) / (total + mass)) for w in words))
        assert found["lattice"] == pytest.approx(sum(math.log10(chance[w]) for w in words))


def test_nothing_to_learn_or_score(spark):
    docs = spark.createDataFrame([("a b",)], "text string")
    none = docs.where("false")
    model = train_model(none, Lattice(PIECES))
    assert score_texts(none, model, keep=[]).collect() == []
    found = score_texts(docs, model, keep=[]).first()["likelihood"]
    assert (found["n_known"], found["base_score"]) == (0, 0.0) and found["score"] == pytest.approx(found["lattice"])
