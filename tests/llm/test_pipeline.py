"""Each stage of the corpus pipeline on a few made-up documents."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline as pipeline
from jobtrail.llm.byte_bpe import ByteBPE
from jobtrail.llm.jobs import VOCABULARY

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def numbered(low: int, high: int) -> str:
    return " ".join(f"word{i}" for i in range(low, high))


@pytest.fixture
def folder(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", numbered(500, 512)), (None, None)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def kept(spark, stage, folder: str, texts: list[tuple]) -> dict:
    docs = spark.createDataFrame([(i, t, "en", None, None if t is None else len(t)) for i, t in texts], SCHEMA)
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    rows = found.collect()
    assert all(r["n_chars"] == (None if r["text"] is None else len(r["text"])) for r in rows)
    return sorted(((r["doc_id"], r["text"]) for r in rows), key=str)


def test_short_and_repetitive_documents_go(spark, folder):
    good = numbered(0, 200)
    assert kept(spark, pipeline.keep_good, folder, [(2, "too short"), (3, "a b c " * 50), (4, None)]) == []
    assert kept(spark, pipeline.keep_good, folder, [(2, "too short"), (1, good)]) == [(1, good)]


def test_first_of_similar_stays(spark, folder):
    one, near, other = numbered(0, 100), numbered(0, 99), numbered(200, 300)
    rows = [(5, one), (3, near), (9, other), (9, other), (None, one), (None, one), (8, None), (7, "")]
    assert kept(spark, pipeline.keep_first_of_similar, folder, rows) == sorted([(3, near), (9, other), (None, one), (8, None), (7, "")], key=str)


def test_repeats_are_cut(spark, folder):
    shared = numbered(0, 20)
    rows = [(1, f"begin {shared} end"), (2, f"start {shared} stop"), (3, None)]
    assert kept(spark, pipeline.cut_repeats, folder, rows) == [(1, f"begin {shared} end"), (2, "start stop"), (3, None)]


def test_benchmark_passages_go(spark, folder):
    rows = [(1, f"see {numbered(500, 511)}"), (2, numbered(503, 509)), (3, None)]
    assert kept(spark, pipeline.keep_unseen, folder, rows) == [(2, numbered(503, 509)), (3, None)]


def test_tokens_give_the_text_again(spark, folder):
    docs = spark.createDataFrame([(1, "Héllo  world\n", None, None, 1), (2, None, None, None, None)], SCHEMA)
    bpe = ByteBPE.from_file(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    found = {r["doc_id"]: bpe.decode(r["tokens"]).decode() for r in pipeline.to_tokens(spark, docs, folder).collect()}
    assert found == {1: "Héllo  world\n", 2: ""}
