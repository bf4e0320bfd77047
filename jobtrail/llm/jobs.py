"""Corpus jobs over the tables of one folder.

Each takes ``(spark, folder)`` and reads ``<folder>/documents.parquet`` and the
other tables that it names.  Labels are learned from a fixed share of the
documents, chosen by the checksum of their id; the others are held out.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.llm import byte_bpe, chat_perspectives, decontamination, jaccard_join, language_id, lattice_model, quality_classifier, quality_rules, substring_dedup, toxicity
from jobtrail.sources.tables import read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def _remainder(parts: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def byte_bpe_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of every text's ids and of the decoded bytes.
    ``tokenizers`` is the folder of rank files, by default ``$TOKENIZER_DIR``."""
    bpe = byte_bpe.ByteBPE.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY))
    return byte_bpe.round_trip(read_table(spark, folder, "documents"), bpe, keep=["doc_id"])


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Document statistics and whether the quality rules keep each document."""
    docs = read_table(spark, folder, "documents")
    trees = quality_rules.train_rules(docs, read_table(spark, folder, "labels"))
    return quality_rules.apply_rules(docs, trees, keep=["doc_id"]).select("doc_id", "verdict.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(4) == 2
    filters = language_id.train_filters(docs, where=~held_out)
    return language_id.identify_language(docs, filters, keep=["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is toxic."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(5) == 0
    grammar = toxicity.train_grammar(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs, grammar, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(3) == 1
    machine = quality_classifier.train_classifier(docs, read_table(spark, folder, "labels").where(~held_out))
    scored = quality_classifier.score_quality(docs, machine, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def text_likelihoods(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How likely each document is under a model of the other ones' words and of
    their spelling.  ``tokenizers`` is the folder of vocabularies, by default
    ``$TOKENIZER_DIR``."""
    docs, held_out = read_table(spark, folder, "documents"), _remainder(7) == 2
    lattice = lattice_model.Lattice.from_file(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECES))
    model = lattice_model.train_model(docs, lattice, where=~held_out)
    found = lattice_model.score_texts(docs, model, keep=["doc_id"])
    return found.select("doc_id", held_out.alias("held_out"), "likelihood.n_tokens", "likelihood.n_known", F.lit(model.total).cast("bigint").alias("train_tokens"), "likelihood.base_score", "likelihood.score", "likelihood.lattice")


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by similar sets of word n-grams."""
    return jaccard_join.similar_documents(read_table(spark, folder, "documents"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Which words of each document stand in a passage of the benchmark."""
    found = decontamination.find_test_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), keep=["doc_id"])
    n_hit = F.aggregate("found.spans", F.lit(0).cast("bigint"), lambda total, span: total + span["words"])
    return found.select("doc_id", "found.n_words", n_hit.alias("n_hit"), F.size("found.items").cast("bigint").alias("n_items"), F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def chat_training_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the perspective of each of its speakers."""
    return chat_perspectives.rotate_perspectives(read_table(spark, folder, "conversations"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one already has in a passage
    of 13 words or more, and a digest of the words left."""
    docs = read_table(spark, folder, "documents")
    found = substring_dedup.remove_repeats(docs, keep=["doc_id"])
    kept = F.btrim(F.regexp_replace(F.coalesce("deduped.text", F.lit("")), r"[\x20\x09-\x0D]+", " "), F.lit(" "))
    return found.select("doc_id", "deduped.n_words", "deduped.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
