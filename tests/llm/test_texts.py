"""Operators that look at each document by itself."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from jobtrail.llm import byte_bpe, jobs, language_id, quality_classifier, quality_rules, text_stats, toxicity
from jobtrail.llm.chat_perspectives import rotate_perspectives
from jobtrail.llm.token_counts import count_tokens
from jobtrail.llm.words import Words
from tests.llm.brute import UNBLANK

# Made-up texts with odd white space, symbols, repeats and scripts.
ODD = [None, "", " ", "\n\n", "a", "  don't   stop \n\n now 123 ", "x\x1cy\x85z　", "é" * 300, "the cat\nthe cat\n\nthe  cat\n a b c a b c", "#$% ***\n" * 9, "中文字 العربية 😀", "!" * 99, "wörd " * 400]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id bigint, text string")


def test_bpe_merges_like_the_rank_order(odd):
    bpe = byte_bpe.ByteBPE.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    other = tiktoken.Encoding("plain", pat_str=byte_bpe.PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    for row in byte_bpe.encode_texts(odd, bpe, keep=["doc_id"]).collect():
        text = ODD[row["doc_id"]] or ""
        assert row["tokens"] == other.encode_ordinary(text)
        assert bpe.decode(row["tokens"]) == text.encode()


def test_rules_count_and_judge(spark, odd):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    trees = quality_rules.train_rules(odd, labels)
    for row in quality_rules.apply_rules(odd, trees, keep=["doc_id"]).collect():
        text, found = ODD[row["doc_id"]] or "", row["verdict"]
        words = UNBLANK.findall(text)
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if UNBLANK.search(x)]
        assert found[:5] == (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(again))
        assert found["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))


def test_scores_dont_depend_on_neighbours(spark):
    # Made-up texts; each begins with the word that another one ends with.
    texts = ["one b", "b two", "two two b", "", "b", "b one"]
    together = text_stats.measure(pa.array(texts))[2]
    assert (together == np.concatenate([text_stats.measure(pa.array([t]))[2] for t in texts])).all()


def test_trees_keep_their_direction():
    dice = np.random.default_rng(1)
    x = dice.random((3000, 2))
    y = (np.sin(9 * x[:, 0]) + x[:, 1] > 0.8).astype(float)
    trees = quality_rules.fit(x, y, [-1, 0])
    grid = np.column_stack([np.linspace(0, 1, 200), np.full(200, 0.5)])
    assert (np.diff(trees.score(grid)) <= 1e-12).all()
    free = quality_rules.fit(x, y, [0, 0])
    assert ((free.score(x) > 0.5) == y).mean() > 0.95


def test_languages_of_held_out_texts(spark, medium_dir, odd):
    rows = jobs.document_languages(spark, medium_dir).where("held_out").join(spark.read.parquet(f"{medium_dir}/documents.parquet").select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert rows.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).head()[0] > 0.97
    filters = language_id.train_filters(odd.withColumn("lang", F.lit(None).cast("string")))
    assert {r["lang_pred"] for r in language_id.identify_language(odd, filters, keep=["doc_id"]).collect()} == {"und"}


def test_filters_dont_depend_on_partitions(spark):
    rows = [(i, f"the {w} went home and slept", "en") for i, w in enumerate("cat dog cow hen pig fox".split())]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    one, many = (language_id.train_filters(docs.repartitionByRange(n, "doc_id")).masks for n in (1, 6))
    assert one.any() and (one == many).all()


def test_quality_of_held_out_texts(spark, medium_dir):
    rows = jobs.quality_scores(spark, medium_dir).where("held_out").join(spark.read.parquet(f"{medium_dir}/labels.parquet"), "doc_id").toPandas()
    good, bad = (rows.score[rows.quality == x].to_numpy() for x in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95


def test_insults_are_learned_and_weighed_by_clause(spark):
    # Made-up comments; "blorf" and "zonkle" play the insults.
    plain = [f"the {w} went home, and then it slept" for w in "cat dog cow hen pig fox owl ant bee elk".split()] * 6
    rude = ["you blorf, go away", "what a zonkle. you zonkle"] * 15
    rows = [(i, t, int(i >= len(plain))) for i, t in enumerate(plain + rude)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    grammar = toxicity.train_grammar(docs.drop("toxic"), docs.select("doc_id", "toxic"))
    new = spark.createDataFrame([(1, "you are a zonkle"), (2, "the owl slept"), (3, None), (4, "")], "doc_id bigint, text string")
    score = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(new, grammar, keep=["doc_id"]).collect()}
    assert score[1] > 0.5 > max(score[2], score[3], score[4])


def test_clauses_are_read_rightly():
    # Made-up sentences; "blorf" plays an insult.
    cases = {
        "I will kill you": ["threat", "aimed threat"], "you should kill the process": ["threat"], "i killed it": ["threat"],
        "I won't kill you": ["threat denied", "aimed threat denied"], "I won’t, but he hurts all of them": ["threat", "aimed threat"],
        "You are a blorf": ["insult", "aimed insult"], "blorf, you know": ["insult"], "what a blorf you are": ["insult", "aimed insult"],
        "She said: you blorf! Blorf": ["insult reported", "aimed insult reported", "insult"], "you are not a blorf": ["insult denied", "aimed insult denied"],
        "": [], "the owl slept": [],
    }
    stem = Words(pa.array(["blorf"]), toxicity._LETTERS).hashes
    grammar = toxicity.Grammar(stem, np.array([2.0]))
    names = [f"{kind} {mood}".strip() for kind in toxicity.KINDS for mood in toxicity.MOODS]
    together = np.expm1(toxicity.parse(pa.array(list(cases)), grammar))
    for (text, expected), row in zip(cases.items(), together):
        assert {n: round(x) for n, x in zip(names, row) if x} == Counter(expected), text


def plain_reading(symbols: list[int]) -> Counter:
    """Each clause by itself, with every insult and attack looked at in turn."""
    found, reported, clause = Counter(), False, []
    for symbol in [*symbols, toxicity.STOP]:
        if symbol not in (toxicity.BREAK, toxicity.STOP):
            clause.append(symbol)
            continue
        told = [reported or toxicity.TELL in clause[: i + 1] for i in range(len(clause))]
        mood = ["reported" if told[i] else "denied" if toxicity.DENY in clause[: i + 1] else "" for i in range(len(clause))]
        waiting = None
        for i, x in enumerate(clause):
            if x == toxicity.ATTACK:
                found["threat", mood[i]] += 1
                behind = next((k for k in range(i + 1, min(i + 4, len(clause))) if clause[k] in (toxicity.TARGET, toxicity.ATTACK)), None)
                if behind is not None and clause[behind] == toxicity.TARGET:
                    found["aimed threat", mood[behind]] += 1
            if x == toxicity.INSULT:
                found["insult", mood[i]] += 1
            if x in (toxicity.INSULT, toxicity.TARGET):
                if waiting not in (None, x):
                    found["aimed insult", mood[i]] += 1
                    waiting = None
                else:
                    waiting = x
        reported = symbol == toxicity.BREAK and (reported or toxicity.TELL in clause)
        clause = []
    return found


def test_composed_machine_equals_plain_reading():
    dice = np.random.default_rng(3)
    following, written = toxicity.compose(toxicity.negation, toxicity.report, toxicity.threat, toxicity.insult)
    for _ in range(2000):
        symbols, state, found = dice.integers(0, len(toxicity.SYMBOLS), 12).tolist(), 0, Counter()
        for symbol in symbols:
            denied, reported, *out = written[state][symbol]
            found.update((kind, reported or denied) for x in out if x for kind in x.split("+"))
            state = following[state][symbol]
        assert found == plain_reading(symbols)


def test_few_toxic_texts_among_many_teach_insults(spark):
    # Made-up comments; "zonkle" plays the insult.
    plain = [f"the {w} went home {n} times, and then it slept" for w in "cat dog cow hen pig fox owl ant bee elk".split() for n in range(40)]
    rude = [f"you zonkle, go {w}" for w in "away home there back on".split()]
    rows = [(i, t, int(i >= len(plain))) for i, t in enumerate(plain + rude)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    grammar = toxicity.train_grammar(docs.drop("toxic"), docs.select("doc_id", "toxic"), rows=100)
    scores = toxicity.score_toxicity(docs, grammar, keep=["toxic"]).toPandas()
    assert scores.score[scores.toxic == 1].min() > 10 * scores.score[scores.toxic == 0].max()
    assert scores.score[scores.toxic == 0].mean() < 0.02


def test_models_without_labels_say_half(spark, odd):
    none = spark.createDataFrame([], "doc_id bigint, toxic int, quality int")
    assert {r["score"] for r in toxicity.score_toxicity(odd, toxicity.train_grammar(odd, none), keep=[]).collect()} == {0.5}
    scores = quality_classifier.score_quality(odd, quality_classifier.train_classifier(odd, none), keep=[]).collect()
    assert len(scores) == len(ODD) and all(0.4 < r["score"] < 0.6 for r in scores)


def test_every_speaker_becomes_the_assistant(spark):
    # A made-up chat with a repeated row, a turn without text and one without a speaker.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|end|>"), (1, 2, "bob", "Hello <|end|>"), (1, 3, "ann", None), (1, 4, None, "?"), (2, None, "ann", "late")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    found = {(r["conv_id"], r["perspective"]): r for r in rows}
    assert set(found) == {(1, "ann"), (1, "bob"), (2, "ann")}
    bob = found[1, "bob"]
    assert bob["text"] == "<|start|>system\nBe kind.<|end|>\n<|start|>user name=ann\nHi<|end|>\n<|start|>assistant\nHello < |end|><|end|>\n<|start|>user name=ann\n<|end|>\n<|start|>user name=unknown\n?<|end|>\n"
    assert [bob["text"][m["first"] : m["first"] + m["chars"]] for m in bob["masks"] if m["train"]] == ["Hello < |end|><|end|>"]
    assert [m["train"] for m in found[1, "ann"]["masks"]] == [False, True, False, True, False]


def test_long_dialogues_keep_speakers_and_instructions(spark):
    # A made-up chat in parts of two turns; each speaker is silent in some part.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 3, "system", "Be brief."), (1, 4, "ann", "Bye"), (1, None, "bob", "Oh")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"), part_turns=2).collect()
    found = {(r["part"], r["perspective"]): r for r in rows}
    assert len(rows) == 8 and set(found) == {(p, s) for p in (0, 1, 2, None) for s in ("ann", "bob")}
    kind, brief = "<|start|>system\nBe kind.<|end|>\n", "<|start|>system\nBe brief.<|end|>\n"
    assert found[1, "ann"]["text"] == kind + "<|start|>user name=bob\nHello<|end|>\n" + brief
    assert found[2, "bob"]["text"] == kind + brief + "<|start|>user name=ann\nBye<|end|>\n"
    assert found[None, "bob"]["text"] == kind + brief + "<|start|>assistant\nOh<|end|>\n"
    assert [m["train"] for m in found[2, "ann"]["masks"]] == [False, False, True]


def test_dialogues_of_any_length_stay_whole(spark):
    # A made-up chat of 1,300 turns; the first is an instruction, one has no number.
    turns = [(1, i or None, "ann" if i % 2 else "bob", f"{i}.") for i in range(1300)] + [(1, -1, "system", "Be kind.")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert [(r["perspective"], r["n_turns"]) for r in sorted(rows, key=lambda r: r["perspective"])] == [("ann", 1301), ("bob", 1301)]
    assert all(r["text"].count("Be kind.") == 1 and sum(m["train"] for m in r["masks"]) == 650 for r in rows)


@pytest.mark.parametrize("block_tokens", [1, 3, 100])
def test_token_files_are_cut_at_separators(spark, tmp_path, block_tokens):
    files = {"a": [5, 6, 7, 0, 0, 8, 0], "b": [1, 2, 3, 4, 5, 6, 7], "c": [], "d": [0]}
    for name, ids in files.items():
        (tmp_path / f"{name}.bin").write_bytes(np.array(ids, "<u4").tobytes())
    rows = count_tokens(spark, str(tmp_path), separator=0, kind="<u4", block_tokens=block_tokens).collect()
    assert sorted((r["file"][-5], r["first"], r["n_tokens"]) for r in rows) == [("a", 0, 3), ("a", 4, 0), ("a", 5, 1), ("b", 0, 7), ("d", 0, 0)]
