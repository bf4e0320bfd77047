"""Warehouse laws: incremental loads end where a full build does, reruns
change nothing, and a build stopped part-way recovers."""

from __future__ import annotations

import tempfile
from datetime import date

from pyspark.sql import functions as F


def first_dates(snapshots, n):
    dates = [r[0] for r in snapshots.select("dt").distinct().orderBy("dt").limit(n).collect()]
    return snapshots.where(F.col("dt") <= F.lit(dates[-1]))


def test_whitespace_variants_and_daily_content_diff(spark):
    from jobtrail.operators.duplicates import whitespace_only_variants
    from jobtrail.operators.staging import observations
    from jobtrail.plans.warehouse_jobs import content_load_diff
    from tests.builders import job, snapshot, snapshots

    # Made-up postings: job 1 reflows its body on day 2 (same hash, two raw
    # bodies); job 2 keeps one body throughout.
    rows = [
        snapshot("r1", "acme", "2024-01-01T06:00:00+00:00",
                 [job(1, content="a b"), job(2, content="c d")], "2024-01-01"),
        snapshot("r2", "acme", "2024-01-02T06:00:00+00:00",
                 [job(1, content="a  b"), job(2, content="c d")], "2024-01-02"),
    ]
    snaps = snapshots(spark, rows)
    variants = whitespace_only_variants(observations(snaps, body=True)).collect()
    assert len(variants) == 1
    row = variants[0]
    assert (row["variants"], str(row["first_dt"]), str(row["min_body_dt"])) == \
        (2, "2024-01-01", "2024-01-02")
    diff = content_load_diff(spark, snaps, tempfile.mkdtemp(prefix="diff-")).collect()
    assert [(r["full_content"], r["daily_content"], r["same_collapsed"]) for r in diff] == \
        [("a  b", "a b", True)]


def test_few_new_versions_are_found_without_moving_bodies(spark):
    from jobtrail.operators.content import new_content

    bodies = spark.createDataFrame(
        [("old", date(2024, 1, 2), "a", ["x"], ["y"]), ("new", date(2024, 1, 3), "c", ["x"], ["y"]), ("new", date(2024, 1, 2), "b", ["x"], ["y"])],
        "content_hash string, dt date, content string, departments array<string>, offices array<string>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the hashes were too large for Spark's own choice
    try:
        added = new_content(bodies, bodies.where("content_hash = 'old'"))
        assert [(r["content_hash"], r["first_seen_dt"], r["content"]) for r in added.collect()] == [("new", date(2024, 1, 2), "b")]
        plan = added._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
