"""Prepare the documents of a folder for training a language model.

``STAGES`` run one after another, each over all that the one before kept:
documents of poor quality go, of similar ones the first stays, passages that an
earlier document has are cut out, documents with benchmark passages go, and the
rest is encoded to tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import byte_bpe, decontamination, jaccard_join, jobs, quality_rules, substring_dedup
from jobtrail.llm.words import free_name
from jobtrail.operators.copies import without_copies
from jobtrail.sources.tables import read_table
from jobtrail.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    verdict = free_name(docs.columns, "verdict")
    trees = quality_rules.train_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(docs, trees, keep=docs.columns, verdict=verdict).where(F.col(verdict)["kept"]).select(docs.columns)


def keep_first_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id, and of each
    repeated row the first.  Documents are similar if they share four fifths of
    their runs of five words.  Documents without an id are in no group and stay."""
    distinct = without_copies(docs, F.col("doc_id"), F.xxhash64("text"))
    others = jaccard_join.similar_documents(distinct.where("doc_id IS NOT NULL"), size=5, percent=80).where("doc_id != component_id").select("doc_id")
    return distinct.join(others, "doc_id", "left_anti")


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages that an earlier one has."""
    others = [c for c in docs.columns if c != "text"]
    found = substring_dedup.remove_repeats(docs, keep=others)
    text = found.columns[-1]
    columns = {c: F.col(c) for c in others} | {"text": F.col(text)["text"]}
    if "n_chars" in others:
        columns["n_chars"] = F.length(F.col(text)["text"]).cast(docs.schema["n_chars"].dataType)
    return found.select(*(columns[c].alias(c) for c in docs.columns))


def keep_unseen(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    found = decontamination.find_test_passages(docs, read_table(spark, folder, "benchmark"), keep=docs.columns)
    return found.where(F.size(F.col(found.columns[-1])["spans"]) == 0).select(docs.columns)


def to_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's id and tokens."""
    bpe = byte_bpe.ByteBPE.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.VOCABULARY))
    return byte_bpe.encode_texts(docs, bpe, keep=["doc_id"])


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_first_of_similar),
    ("substring dedup", cut_repeats),
    ("benchmark decontamination", keep_unseen),
    ("byte-level BPE", to_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document that the stages keep.  Each stage's result
    is written as Parquet and read by the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs
