"""Approximate reports at sketch cost: HyperLogLog distinct counts and
quantile summaries, both merged from per-partition sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import week_start

# Relative standard deviation of the HyperLogLog distinct counts.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/ACCURACY of the group size.
QUANTILE_ACCURACY = 10_000


def approx_distinct_by_week(snapshots: DataFrame, obs: DataFrame) -> DataFrame:
    """Per week with observations: approximate distinct postings, and distinct
    boards among the replies stored that week (empty replies included)."""
    postings = obs.groupBy(week_start("dt").alias("week_start")).agg(
        F.approx_count_distinct("job_id", DISTINCT_RSD).alias("postings"))
    boards = snapshots.groupBy(week_start("dt").alias("week_start")).agg(
        F.approx_count_distinct("company", DISTINCT_RSD).alias("boards"))
    return postings.join(boards, "week_start", "left").select(
        "week_start", "postings", F.coalesce("boards", F.lit(0)).alias("boards"))


def body_length_quantiles(content: DataFrame, obs: DataFrame) -> DataFrame:
    """Per board: exact number of versions and approximate p50/p90/p99 of the
    raw body length of those versions.

    ``content`` is one row per hash with its smallest raw body; ``obs`` gives
    the boards each hash is observed under.
    """
    lengths = content.where(F.col("content").isNotNull()).select(
        "content_hash", F.length("content").cast("long").alias("len"))
    boards = obs.select("content_hash", "company_slug").distinct()
    per_board = boards.join(lengths, "content_hash", "inner")
    q = F.percentile_approx("len", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    grouped = per_board.groupBy("company_slug").agg(
        F.count(F.lit(1)).alias("versions"), q.alias("q"))
    return grouped.select(
        "company_slug", "versions",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
