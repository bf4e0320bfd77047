"""Content-addressed bodies: one row per posting version, and its plain text.

A body is stored once under its content hash.  Deduplication is a single
``groupBy(content_hash)`` whose partial aggregate runs before the shuffle, so
a version seen on thousands of runs ships one row per map task, not one per
sighting.  HTML cleaning runs once per hash, after deduplication, never per
observation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import char_count, html_unescape, plain_text, word_count
from jobtrail.operators.copies import BROADCAST_KEYS
from jobtrail.storage import stored

CONTENT_COLUMNS = ["content_hash", "first_seen_dt", "content", "departments", "offices"]
TEXT_COLUMNS = [
    "content_hash", "first_seen_dt", "departments", "offices", "content_text",
    "content_char_count", "content_word_count",
]


def dedup_content(bodies: DataFrame) -> DataFrame:
    """Each distinct hash once: earliest date, smallest raw body and one set of
    sorted department and office names.

    The date and the body are chosen independently; the smallest body ignores
    NULL.  Names are taken as the smallest array, which is one of the
    observations' arrays and makes reruns repeatable.
    """
    return bodies.groupBy("content_hash").agg(
        F.min("dt").alias("first_seen_dt"),
        F.min("content").alias("content"),
        F.min("departments").alias("departments"),
        F.min("offices").alias("offices"),
    )


def new_content(bodies: DataFrame, stored_hashes: DataFrame) -> DataFrame:
    """Versions of a batch that the stored content table lacks.

    The anti-join runs on hash keys alone: the batch's distinct hashes (a
    map-side reduced, body-free shuffle) minus the stored ones.  The new hashes
    are stored and counted.  A daily increment has few, so they are sent to every
    task and known bodies are never moved.  If there are many, the batch is
    reduced to one row per hash first.  The hash is never NULL, so plain anti and
    semi joins are exact.
    """
    batch_keys = bodies.select("content_hash").distinct()
    new_keys = stored(batch_keys.join(stored_hashes.select("content_hash"), "content_hash", "left_anti"), "new_hashes")
    if new_keys.count() <= BROADCAST_KEYS:
        return dedup_content(bodies.join(F.broadcast(new_keys), "content_hash", "left_semi"))
    return dedup_content(bodies).join(new_keys, "content_hash", "left_semi")


def content_text(content: DataFrame) -> DataFrame:
    """Plain text of each version with character and word counts; the raw
    body is not carried forward."""
    cleaned = content.select(
        "content_hash", "first_seen_dt", "departments", "offices",
        plain_text("content").alias("content_text"),
    )
    return cleaned.select(
        "content_hash", "first_seen_dt", "departments", "offices", "content_text",
        char_count("content_text").alias("content_char_count"),
        word_count("content_text").alias("content_word_count"),
    )


def decode_entities(content: DataFrame) -> DataFrame:
    """One layer of entity decoding applied to each stored raw body."""
    return content.select("content_hash", html_unescape("content").alias("decoded"))
