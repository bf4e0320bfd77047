"""Toxicity scores from a weighted finite-state grammar of clauses.

Words are read as symbols: insult (a learned stem with its weight), attack, target,
negation, reporting verb or other.  Small transducers each follow one thing through
a sentence: whether a clause is negated, whether it is reported speech, whom a
threat is aimed at and whom an insult.  Their composition reads each sentence once
and notes every insult and threat with its target and mood.  What each is worth is
learned from labels, so "I won't hurt you" and "she said ..." count for little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.llm.words import Alphabet, Words, annotate, labelled_sample, pieces, span_hashes, text_bytes

TRAINING_ROWS = 20_000
"""Toxic texts, and as many others, that the grammar's weights are learned from
at most."""
STEMS = 5_000
"""Learned insult stems, the most telling first."""
STEM_BYTES = (4, 5, 6, 7)
CHANCE = 0.001
"""A stem is learned if, were it no insult, its texts would be toxic so often
with at most this probability (Chernoff's bound).  One text alone never shows
it: where toxic texts are rare, each of their rare words would pass."""
LEAST_WEIGHT = 1.5

# Words with a role in the grammar: English, German, French and Spanish.
ENGLISH_ATTACKS = "kill hurt destroy burn stab shoot beat strangle murder"
"""Each with the endings -s, -ed and -ing too."""
ATTACKS = (
    "stabbed stabbing shot beaten strangled strangling destroys töten töte tötet tötete getötet umbringen umgebracht verbrennen verbrenne "
    "tuer tue tué tuerai brûler brûle frapper frappe matar mato mataré matado quemar quemaré pegar pegaré")
TARGETS = "you your yours yourself he him his she her they them their du dich dir euch ihr ihn ihm ihnen sie tu toi te vous lui leur ils elle tú ti usted ustedes ellos ella"
NEGATIONS = "not no never cannot nobody nicht kein keine keinen nie niemals ne pas jamais nunca jamás tampoco"
CONTRACTIONS = "are ca could did does do had has have is must need should was were wo would"
"""Negated with n't."""
REPORTS = "said says say wrote writes called calls claimed claims quoted told sagte sagt schrieb nannte dit disait écrit dijo dice escribió"

SYMBOLS = OTHER, INSULT, ATTACK, TARGET, DENY, TELL, BREAK, STOP = range(8)
"""What the transducers read; clauses end with ``BREAK``, sentences with ``STOP``."""
OBJECT_WORDS = 2
"""How far behind an attack its target may stand, as in "hurt all of you"."""

Machine = Callable[[object, int], tuple[object, str]]
"""A transducer: from its state (at first None) and a symbol, the next state and
what it writes."""


def negation(state, symbol: int):
    """Writes "denied" from a negation to the end of its clause."""
    state = None if symbol in (BREAK, STOP) else state or ("denied" if symbol == DENY else None)
    return state, state or ""


def report(state, symbol: int):
    """Writes "reported" from a reporting verb to the end of its sentence."""
    state = None if symbol == STOP else state or ("reported" if symbol == TELL else None)
    return state, state or ""


def threat(state, symbol: int):
    """Writes "threat" at an attack, and "aimed threat" at the target behind it.
    Who stands before it is the attacker, no target."""
    if symbol == ATTACK:
        return OBJECT_WORDS + 1, "threat"
    if state and symbol == TARGET:
        return None, "aimed threat"
    return (state - 1 or None) if state and symbol not in (BREAK, STOP) else None, ""


def insult(state, symbol: int):
    """Writes "insult", and "aimed insult" once a clause has both an insult and a
    target, whichever comes first."""
    if symbol in (BREAK, STOP):
        return None, ""
    if symbol == INSULT:
        return (None if state == "target" else "insult"), "insult+aimed insult" if state == "target" else "insult"
    if symbol == TARGET:
        return (None, "aimed insult") if state == "insult" else ("target", "")
    return state, ""


KINDS, MOODS = ("threat", "aimed threat", "insult", "aimed insult"), ("", "denied", "reported")


def compose(*machines: Machine) -> tuple[list[list[int]], list[list[tuple[str, ...]]]]:
    """One transducer that runs all of them side by side: the next state and what
    they write, for each of its states and each symbol."""
    states, following, written = [(None,) * len(machines)], [], []
    for state in states:  # grows as new states are reached
        steps = [[machine(own, symbol) for machine, own in zip(machines, state)] for symbol in SYMBOLS]
        reached = [tuple(own for own, _ in step) for step in steps]
        states += dict.fromkeys(x for x in reached if x not in states)
        following.append([states.index(x) for x in reached])
        written.append([tuple(out for _, out in step) for step in steps])
    return following, written


def _noted(written: tuple[str, ...]) -> list[int]:
    """The counts that a composed output raises: one for each kind and mood."""
    denied, reported, *found = written
    mood = MOODS.index(reported or denied)
    return [KINDS.index(kind) * len(MOODS) + mood for out in found if out for kind in out.split("+")]


_NEXT, _WRITTEN = compose(negation, report, threat, insult)
_NOTED = [[_noted(x) for x in row] for row in _WRITTEN]
_COUNTS = len(KINDS) * len(MOODS)

_LETTERS = Alphabet({*range(0x61, 0x7B), 0x27, *range(0x80, 0x100)}, lower=True)
_BREAKS, _STOPS = (np.isin(np.arange(256), list(x)) for x in (b".,;:!?\n", b".!?\n"))


@dataclass
class Grammar:
    """``stems`` are sorted hashes with ``weights``; ``parts`` weighs what the
    transducer counts."""

    stems: np.ndarray
    weights: np.ndarray
    parts: np.ndarray = field(default_factory=lambda: np.zeros(1))


def _roles() -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words with a fixed role, sorted, and their symbols."""
    attacks = {*ATTACKS.split(), *(w + end for w in ENGLISH_ATTACKS.split() for end in ("", "s", "ed", "ing"))}
    denials = {*NEGATIONS.split(), *(w + end for w in CONTRACTIONS.split() for end in ("n't", "n’t"))}
    told = dict.fromkeys(attacks, ATTACK) | dict.fromkeys(TARGETS.split(), TARGET) | dict.fromkeys(denials, DENY) | dict.fromkeys(REPORTS.split(), TELL)
    hashes = Words(pa.array(list(told)), _LETTERS).hashes
    order = np.argsort(hashes)
    return hashes[order], np.array(list(told.values()))[order]


def _stems(words: Words) -> Iterator[np.ndarray]:
    """Hashes of each word's opening of every stem length, and of the word."""
    size = words.ends - words.starts
    for length in STEM_BYTES:
        yield np.where(size >= length, span_hashes(words.data, words.starts, np.minimum(words.ends, words.starts + length), _LETTERS.values), 0)


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


def parse(texts: pa.Array, grammar: Grammar) -> np.ndarray:
    """What the grammar finds in each text: how often each kind in each mood, the
    insults' weight in each mood, the heaviest clause, and all weight for each root
    of the number of words.  Only sentences with an insult or attack are read."""
    words = Words(texts, _LETTERS)
    weight = np.zeros(len(words.hashes))
    for stems in _stems(words):
        weight = np.maximum(weight, _look_up(grammar.stems, grammar.weights, stems, 0.0))
    symbols = _look_up(*_roles(), words.hashes, OTHER)
    symbols[(weight > 0) & (symbols == OTHER)] = INSULT
    clause, sentence = (np.searchsorted(np.union1d(np.flatnonzero(x[words.data]), words.offsets), words.starts, "right") for x in (_BREAKS, _STOPS))
    hits = np.flatnonzero((symbols == INSULT) | (symbols == ATTACK))
    starts = np.unique(np.searchsorted(sentence, sentence[hits]))
    out = np.zeros((len(words.counts), _COUNTS + len(MOODS) + 2))
    owners = np.searchsorted(words.first, starts, "right") - 1
    for text, low, high in zip(owners.tolist(), starts.tolist(), np.searchsorted(sentence, sentence[starts], "right").tolist()):
        state, last, total, found = 0, clause[low], 0.0, out[text]
        for symbol, part, heavy in zip(symbols[low:high].tolist(), clause[low:high].tolist(), weight[low:high].tolist()):
            if part != last:
                state, last, total = _NEXT[state][BREAK], part, 0.0
            for count in _NOTED[state][symbol]:
                found[count] += 1
            if symbol == INSULT:
                mood = _NOTED[state][symbol][0] % len(MOODS)
                found[_COUNTS + mood] += heavy
                total += heavy * (mood == 0)
                found[-2] = max(found[-2], total)
            state = _NEXT[state][symbol]
    out[:, -1] = out[:, _COUNTS : _COUNTS + len(MOODS)].sum(axis=1) / np.sqrt(words.counts + 1)
    return np.log1p(out)


def train_grammar(docs: DataFrame, labels: DataFrame, *, key: str = "doc_id", text: str = "text", label: str = "toxic", rows: int = TRAINING_ROWS) -> Grammar:
    """Learn insult stems and the weights of roles from at most ``rows`` toxic
    texts and ``rows`` others, so that rare toxic ones aren't lost among the
    others.  Scores keep to the share of toxic texts among all labelled ones.
    Without labelled texts every score is 0.5."""
    is_toxic = F.col(label).cast("double") > 0.5
    chosen = F.broadcast(labelled_sample(labels.where(is_toxic), key, label, rows).unionByName(labelled_sample(labels.where(~is_toxic), key, label, rows)))
    texts = docs.select(key, text).join(chosen, key).select("label", F.col(text).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, 1):
                marks, words = piece.column(0).to_numpy() > 0.5, Words(piece.column(1), _LETTERS)
                owner = words.owners().astype(np.uint64)
                for stems in _stems(words):
                    at = np.unique(np.stack([owner, stems], axis=1)[stems != 0], axis=0)
                    found, place = np.unique(at[:, 1], return_inverse=True)
                    toxic = np.bincount(place, marks[at[:, 0].astype(int)], len(found))
                    values = [found.view(np.int64), toxic.astype(np.int64), np.bincount(place, minlength=len(found))]
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in values], ["stem", "toxic", "texts"])

    usable = labels.select(F.col(key), F.col(label).cast("double").alias("label")).dropna()
    labelled = {r["toxic"]: r["count"] for r in usable.groupBy((F.col("label") > 0.5).alias("toxic")).count().collect()}
    sizes = [min(rows, labelled.get(x, 0)) for x in (False, True)]
    toxic, texts_in = F.sum("toxic"), F.sum("texts")
    others, share = F.col("texts") - F.col("toxic"), (sizes[True] + 0.5) / (sum(sizes) + 1)
    odds = F.log((F.col("toxic") + 0.5) / (sizes[True] + 1)) - F.log((others + 0.5) / (sizes[False] + 1))
    surprise = F.col("toxic") * F.log(F.col("toxic") / F.col("texts") / share) + F.when(others > 0, others * F.log(others / F.col("texts") / (1 - share))).otherwise(0.0)
    counted = texts.mapInArrow(count, "stem bigint, toxic bigint, texts bigint").groupBy("stem").agg(toxic.alias("toxic"), texts_in.alias("texts"))
    telling = counted.where(F.col("toxic") > 1).withColumn("weight", odds).where((F.col("weight") >= LEAST_WEIGHT) & (surprise >= -np.log(CHANCE)))
    stems = telling.orderBy(F.desc("weight"), "stem").limit(STEMS).select("stem", "weight").toPandas()
    hashes = stems["stem"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    grammar = Grammar(hashes[order], stems["weight"].to_numpy(float)[order])
    shared = docs.sparkSession.sparkContext.broadcast(grammar)
    sample = annotate(texts, ["label"], "text", "found array<double>", lambda t: [pa.array(list(parse(t, shared.value)), pa.list_(pa.float64()))]).toPandas()
    if len(sample):
        grammar.parts = _fit(np.stack(sample["found"].to_list()), sample["label"].to_numpy() > 0.5)
        if all(sizes):  # undo what choosing each label by itself did to their shares
            grammar.parts[-1] += np.log(labelled[True] / sizes[True]) - np.log(labelled[False] / sizes[False])
    return grammar


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method; the intercept comes last."""
    x = np.column_stack([x, np.ones(len(x))])
    out = np.zeros(x.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ out, -30, 30)))
        bend = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + penalty * np.eye(len(out))
        out += np.linalg.solve(bend, x.T @ (y - chance) - penalty * out)
    return out


def score_toxicity(docs: DataFrame, grammar: Grammar, *, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and ``score``, the chance that
    it is toxic.  A null or empty text is scored like one without any hit."""
    shared = docs.sparkSession.sparkContext.broadcast(grammar)

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = shared.value.parts
        raw = parse(texts, shared.value) @ parts[:-1] + parts[-1] if len(parts) > 1 else np.zeros(len(texts))
        return [pa.array(1 / (1 + np.exp(-np.clip(raw, -30, 30))))]

    return annotate(docs, keep, text, "score double", compute)
