"""Operators that compare documents, against plain versions over every text."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from jobtrail.llm import jaccard_join, substring_dedup
from jobtrail.llm.decontamination import find_test_passages
from tests.llm import brute

SCHEMA = "doc_id bigint, text string, found string, n_words int, block int"


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: copies, edited copies, shared passages, repeated words,
    empty and missing texts and a very long one."""
    dice = random.Random(4)
    some = lambda n: [dice.choice("ab cd ef gh ij kl mn op Qr st üv wx".split()) + str(dice.randrange(40)) for _ in range(n)]
    base, passage, out = some(120), some(30), {}
    for key in range(90):
        words = some(dice.randrange(1, 80))
        if key % 3 == 0:
            words = list(base)
            for _ in range(dice.randrange(4)):
                words[dice.randrange(len(words))] = "edit"
        elif key % 3 == 1:
            words[5:5] = passage[: dice.randrange(8, 30)]
        out[1000 - 7 * key] = dice.choice([" ", "\n", " \t"]).join(words)
    return out | {1: None, 2: "", 3: " \n ", 4: "same " * 50, 5: "same " * 60, 6: "one two", 7: "One TWO", 8: " ".join(some(30_000)), 9: "a\x1cb c"}


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(k, v, "x", 1, 2) for k, v in texts.items()], SCHEMA).repartition(5)


def test_repeated_passages_go(docs, texts):
    expected = brute.repeats(texts, 13)
    found = {r["doc_id"]: r for r in substring_dedup.remove_repeats(docs, keep=["doc_id", "n_words", "block"]).collect()}
    assert found.keys() == texts.keys()
    for key, gone in expected.items():
        words = brute.UNBLANK.findall(texts[key] or "")
        result = found[key]["deduped"]
        assert (result["n_words"], result["n_removed"]) == (len(words), sum(gone))
        assert brute.UNBLANK.findall(result["text"] or "") == [w for w, x in zip(words, gone) if not x]
    assert found[1]["deduped"]["text"] is None and found[8]["deduped"]["text"] == texts[8]
    assert sum(map(sum, expected.values())) > 1000


def test_automaton_knows_the_first_document():
    sequences = [[1, 2, 3, 4, 5], [9, 2, 3, 4, 7], [2, 3, 4]]
    automaton = substring_dedup.Automaton()
    for owner, words in zip((5, 3, 4), sequences):
        automaton.add(words, owner)
    automaton.finish()
    assert [automaton.earliest(x, 3) for x in sequences] == [[5, 3, 5], [3, 3, 3], [3]]


def test_similar_documents_are_linked(docs, texts):
    rows = jaccard_join.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute.components(texts, 4, 85)


def test_no_link_is_lost_at_lower_limits(spark):
    # Made-up pairs of texts that share just over half of their runs of words.
    texts = {}
    for key in range(0, 120, 2):
        words = [f"w{key}x{i}" for i in range(100)]
        texts[key], texts[key + 1] = " ".join(words), " ".join(words[:70] + [f"v{key}x{i}" for i in range(30)])
    rows = jaccard_join.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), percent=50).collect()
    expected = brute.components(texts, 4, 50)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == expected
    assert len({first for _, first in expected.values()}) == 60


def test_corpus_keeps_one_of_near_copies(spark):
    # Made-up texts: the second shares 0.81 of its runs of words with the first.
    words = [f"w{i}" for i in range(100)]
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[:90] + [f"v{i}" for i in range(10)])), (3, "something else")], "doc_id bigint, text string")
    assert {r["doc_id"] for r in corpus_pipeline.keep_first_of_similar(spark, docs, "").collect()} == {1, 3}


def test_clusters_in_parts_give_the_same_links(docs, texts, monkeypatch):
    monkeypatch.setattr(jaccard_join, "CLUSTER_TOKENS", 600)
    rows = jaccard_join.similar_documents(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == brute.components(texts, 4, 85)


@pytest.mark.parametrize("test_bytes", [1 << 20, 300])
def test_benchmark_passages_are_found(spark, docs, texts, test_bytes):
    items = [(1, texts[1000]), (2, texts[993][:200]), (10, "One two."), (10, "one TWO"), (None, texts[986]), (3, None), (4, "..."), (5, "nowhere at all")]
    found = find_test_passages(docs, spark.createDataFrame(items, "item_id int, text string"), keep=["doc_id", "found"], test_bytes=test_bytes)
    assert found.columns == ["doc_id", "found", "found_"]
    for row in found.collect():
        result = row["found_"]
        assert (result["n_words"], sum(s["words"] for s in result["spans"]), result["items"]) == brute.test_hits(texts[row["doc_id"]], items, 10)


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeats(none, keep=["doc_id"]).isEmpty()
    assert jaccard_join.similar_documents(none).isEmpty()
    no_items = spark.createDataFrame([], "item_id int, text string")
    assert find_test_passages(docs, no_items, keep=["doc_id"]).where("size(found.spans) > 0").isEmpty()


def test_blocks_without_any_window_keep_their_texts(spark, texts):
    # More blocks than documents with a window, so that most send nothing.
    few = {k: v for k, v in texts.items() if k < 100}
    spark.conf.set("spark.sql.shuffle.partitions", 40)
    try:
        found = substring_dedup.remove_repeats(spark.createDataFrame([(k, v, "x", 1, 2) for k, v in few.items()], SCHEMA), keep=["doc_id"]).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", 8)
    assert {r["doc_id"]: r["deduped"]["n_removed"] for r in found} == {k: sum(gone) for k, gone in brute.repeats(few, 13).items()}
