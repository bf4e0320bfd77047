"""Duplicate bodies: exact copies across URLs, white-space variants, hash
collisions and near copies.

Near copies are found by an exact join on the rarest of each body's 5-word
shingles, which any similar enough body must share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import body_key, body_passages
from jobtrail.functions.text import WS
from jobtrail.storage import cut_lineage

SHINGLE_WORDS = 5
# Jaccard similarity from which two bodies are near copies.
MIN_JACCARD = 0.9


def cross_board_duplicates(obs: DataFrame) -> DataFrame:
    """The same body (up to white space) published under two or more URLs.

    ``obs`` has content, absolute_url, company_slug and job_id.
    """
    keyed = obs.where(F.col("content").isNotNull()).select(
        body_key("content").alias("body_key"), "absolute_url", "company_slug", "job_id")
    grouped = keyed.groupBy("body_key").agg(
        F.count_distinct("absolute_url").alias("urls"),
        F.count_distinct("company_slug").alias("boards"),
        F.count_distinct("job_id").alias("postings"))
    return grouped.where(F.col("urls") >= 2)


def whitespace_only_variants(obs: DataFrame) -> DataFrame:
    """Content hashes stored with two or more distinct raw bodies.

    Bodies are compared through their MD5.  Only the bodies of the hashes found
    that way are moved, to find the smallest one.
    """
    body = F.col("content")
    found = obs.groupBy("content_hash", F.md5(body).alias("body_md5")).agg(F.min("dt").alias("dt")).groupBy("content_hash").agg(
        F.count("body_md5").alias("variants"), F.min("dt").alias("first_dt")).where(F.col("variants") >= 2)
    # The smallest body's earliest date: struct order is body first, then date.
    smallest = obs.where(body.isNotNull()).join(found.select("content_hash"), "content_hash", "left_semi").groupBy("content_hash").agg(
        F.min(F.struct(body, "dt")).alias("smallest"))
    return found.join(smallest, "content_hash").select(
        "content_hash", "variants", "first_dt", F.col("smallest.dt").alias("min_body_dt"))


def hash_separator_collisions(jobs: DataFrame) -> DataFrame:
    """Content hashes whose observations disagree on department or office
    names; a NULL list counts as a value of its own.

    ``jobs`` has content_hash and the sorted ``departments`` and ``offices``
    name arrays (NULL when the list is NULL).
    """
    grouped = jobs.groupBy("content_hash").agg(
        F.count_distinct(F.struct(F.col("departments").alias("v"))).alias("department_variants"),
        F.count_distinct(F.struct(F.col("offices").alias("v"))).alias("office_variants"))
    return grouped.where((F.col("department_variants") >= 2) | (F.col("office_variants") >= 2))


def shingles(body) -> F.Column:
    """Distinct 5-word windows of the lower-cased body split on white space;
    a body of fewer words is one shingle of all its words."""
    words = F.filter(F.split(F.lower(body), WS + "+", -1), lambda w: w != "")

    def windows(split: F.Column) -> F.Column:
        return F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(split) - SHINGLE_WORDS + 1, F.lit(1))),
            lambda i: F.array_join(F.slice(split, i, SHINGLE_WORDS), " "))

    # As a lambda's argument the words are split once, not again for every window.
    return F.array_distinct(F.transform(F.array(words), windows)[0])


def near_duplicate_pairs(bodies: DataFrame, min_jaccard: float = MIN_JACCARD) -> DataFrame:
    """All pairs of versions (hash_a < hash_b) whose bodies' shingle sets have
    Jaccard similarity of at least ``min_jaccard``, with the exact value.

    ``bodies`` has content_hash and content (one row per hash, NULL bodies
    are dropped).  Equal sets are collapsed first.  A set of n shingles that is
    similar enough to another shares at least ``min_jaccard * n`` of them, so
    in any common order the two share one among their first
    ``n - ceil(min_jaccard * n) + 1``.  With the rarest shingles first, few
    other sets meet there.  Shingles are compared by 64-bit hashes; two of the same
    pair of bodies share one with a chance of about 1e-14.
    """
    sets = cut_lineage(bodies.where(F.col("content").isNotNull()).select(
        "content_hash", F.sort_array(F.transform(shingles(F.col("content")), lambda s: F.xxhash64(s))).alias("sh")))
    keyed = sets.select("content_hash", F.md5(F.array_join(F.col("sh").cast("array<string>"), " ")).alias("set_id"))
    distinct_sets = sets.join(
        keyed.groupBy("set_id").agg(F.min("content_hash").alias("content_hash")), "content_hash")
    tokens = distinct_sets.select("set_id", F.explode("sh").alias("token"))
    rarity = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ordered = tokens.join(rarity, "token", "left").groupBy("set_id").agg(
        F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(1)).alias("sets"), "token"))).alias("sh"))
    size = F.size("sh")
    # The small term keeps a product such as 0.9 * 10 from being rounded up.
    prefix = F.slice("sh", 1, (size - F.ceil(min_jaccard * size - 1e-9) + 1).cast("int"))
    opening = ordered.select("set_id", size.alias("size"), F.explode(prefix).alias("t")).where("t.sets > 1")
    left = opening.select(F.col("set_id").alias("set_a"), F.col("size").alias("size_a"), "t")
    right = opening.select(F.col("set_id").alias("set_b"), F.col("size").alias("size_b"), "t")
    candidates = left.join(right, "t").where(
        (F.col("set_a") < F.col("set_b"))
        & (F.least("size_a", "size_b") >= min_jaccard * F.greatest("size_a", "size_b") - 1e-9)
    ).select("set_a", "set_b").distinct()
    whole = distinct_sets.select("set_id", "sh")
    common = F.size(F.array_intersect("sa", "sb"))
    similar = (candidates
               .join(whole.toDF("set_a", "sa"), "set_a").join(whole.toDF("set_b", "sb"), "set_b")
               .select("set_a", "set_b", (common / (F.size("sa") + F.size("sb") - common)).alias("jaccard"))
               .where(F.col("jaccard") >= min_jaccard))
    equal = keyed.groupBy("set_id").count().where("count > 1").select(
        F.col("set_id").alias("set_a"), F.col("set_id").alias("set_b"), F.lit(1.0).alias("jaccard"))
    members = keyed.select(F.col("set_id").alias("set_a"), F.col("content_hash").alias("one")).join(
        similar.unionByName(equal), "set_a").join(
        keyed.select(F.col("set_id").alias("set_b"), F.col("content_hash").alias("other")), "set_b")
    return members.where((F.col("set_a") != F.col("set_b")) | (F.col("one") < F.col("other"))).select(
        F.least("one", "other").alias("hash_a"), F.greatest("one", "other").alias("hash_b"), "jaccard")


def board_boilerplate(latest: DataFrame, content: DataFrame) -> DataFrame:
    """Passages that a board repeats in more than half of its postings, and in two
    at least, such as the company's portrait.

    ``latest`` has each posting's latest version on each board (job_id,
    company_slug, content_hash); postings without a body don't count.
    """
    passages = content.where(F.col("content").isNotNull()).select("content_hash", body_passages("content").alias("passages"))
    postings = latest.where(F.col("job_id").isNotNull()).join(passages, "content_hash").select(F.col("company_slug").alias("company"), "passages")
    boards = postings.groupBy("company").agg(F.count(F.lit(1)).alias("board_postings"))
    found = postings.select("company", F.explode("passages").alias("passage")).groupBy("company", "passage").agg(F.count(F.lit(1)).alias("postings"))
    return found.where("postings > 1").join(boards, "company").where("2 * postings > board_postings").select(
        "company", "passage", "postings", "board_postings", (F.col("postings") / F.col("board_postings")).alias("share"))
