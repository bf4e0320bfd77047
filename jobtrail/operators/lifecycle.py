"""Posting lifecycle: when a posting was seen and whether it has closed.

Absence is not closure.  A posting is closed only when its board has a later
*successful* fetch (``ok`` or ``ok_empty``) on a UTC date strictly after the
posting's last sighting.  A failed fetch, a missing log row or a second run on
the same date closes nothing.

The closure test needs one number per board, the latest successful fetch
date, so the run log is reduced to one row per board before it meets the
postings.  That table grows with the number of boards, not with history, and
adaptive execution broadcasts it once its measured size is small; otherwise
the join stays a shuffle join with skew splitting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions import utc_date
from jobtrail.operators.staging import OK_STATUSES

LIFECYCLE_COLUMNS = ["job_id", "company_slug", "first_seen", "last_seen", "is_closed"]

# Attributes the mart takes from a posting's latest observation.
LATEST_ATTRIBUTES = [
    "company_slug", "company_name", "title", "absolute_url", "employment",
    "language", "location", "first_published", "content_hash",
]


def successful_fetches(staged_log: DataFrame) -> DataFrame:
    """Log rows that count as evidence: status ``ok`` or ``ok_empty``."""
    return staged_log.where(F.col("status").isin(*OK_STATUSES))


def latest_success_by_board(staged_log: DataFrame) -> DataFrame:
    """One row per board: the UTC date of its latest successful fetch."""
    return successful_fetches(staged_log).groupBy("company_slug").agg(
        F.max(utc_date("run_started_at")).alias("last_ok_date"))


def latest_first_order(*extra: str) -> list[str]:
    """Sort key of 'most recent observation': date, write instant, run id."""
    return ["dt", "extracted_at", "run_id", *extra]


def job_rollup(obs: DataFrame, attributes: list[str] | None = None) -> DataFrame:
    """One row per job id: first and last date and its latest observation.

    The latest observation is the greatest (dt, extracted_at, run_id, ...)
    struct, an aggregate that combines on the map side, so a posting with a
    very long history never lands whole in one task the way a window would.
    Its board becomes the posting's board, which makes the lifecycle and the
    latest attributes of that board agree by construction.
    """
    attributes = attributes or ["company_slug"]
    order = latest_first_order()
    latest = F.max(F.struct(*[F.col(c) for c in order + [a for a in attributes if a not in order]]))
    rolled = obs.groupBy("job_id").agg(
        F.min("dt").alias("first_seen"),
        F.max("dt").alias("last_seen"),
        latest.alias("latest"),
    )
    return rolled.select(
        "job_id", "first_seen", "last_seen",
        *[F.col("latest")[a].alias(a) for a in attributes],
    )


def close_postings(spans: DataFrame, staged_log: DataFrame) -> DataFrame:
    """Add ``is_closed``: a successful fetch of the board after ``last_seen``."""
    evidence = latest_success_by_board(staged_log)
    joined = spans.join(evidence, "company_slug", "left")
    return joined.withColumn(
        "is_closed",
        F.coalesce(F.col("last_ok_date") > F.col("last_seen"), F.lit(False)),
    ).drop("last_ok_date")


def lifecycle(obs: DataFrame, staged_log: DataFrame) -> DataFrame:
    """First seen, last seen and closure per job id (grouped by id alone)."""
    spans = job_rollup(obs.select("job_id", "company_slug", "dt", "extracted_at", "run_id"))
    return close_postings(spans, staged_log).select(*LIFECYCLE_COLUMNS)


def next_event_after(keys: DataFrame, events: DataFrame, payload: list[str]) -> DataFrame:
    """For each (company_slug, d) key, the event of the board with the smallest
    date strictly after ``d``.

    ``keys`` has (company_slug, d); ``events`` has (company_slug, event_date,
    *payload) with at most one row per board and date.  Both are small - one
    row per board and date - so a window per board over their union resolves
    every key without pairing keys with dates.  Sorted by date descending,
    with keys ahead of events of the same date, the last event before a key
    row is the nearest later one.
    """
    key_rows = keys.select(
        "company_slug", F.col("d").alias("at"), F.lit(0).alias("kind"),
        F.lit(None).cast("struct<" + ",".join(
            f"{c}:{events.schema[c].dataType.simpleString()}" for c in ["event_date", *payload]
        ) + ">").alias("event"))
    event_rows = events.select(
        "company_slug", F.col("event_date").alias("at"), F.lit(1).alias("kind"),
        F.struct("event_date", *payload).alias("event"))
    w = (Window.partitionBy("company_slug")
         .orderBy(F.col("at").desc(), F.col("kind").asc())
         .rowsBetween(Window.unboundedPreceding, -1))
    resolved = key_rows.unionByName(event_rows).withColumn(
        "next", F.last("event", ignorenulls=True).over(w))
    return resolved.where(F.col("kind") == 0).select(
        "company_slug", F.col("at").alias("d"), "next")


def closure_evidence(lifecycle_df: DataFrame, staged_log: DataFrame) -> DataFrame:
    """For each closed posting, the earliest successful fetch that proves it:
    the first by instant, then run id, on the first UTC date after last_seen.
    """
    fetches = successful_fetches(staged_log).select(
        "company_slug", "run_id", "status", "run_started_at",
        utc_date("run_started_at").alias("event_date"))
    per_day = fetches.groupBy("company_slug", "event_date").agg(
        F.min(F.struct("run_started_at", "run_id", "status")).alias("first"))
    closed = lifecycle_df.where("is_closed").select("job_id", "company_slug", "last_seen")
    keys = closed.select("company_slug", F.col("last_seen").alias("d")).distinct()
    found = next_event_after(keys, per_day, ["first"])
    joined = closed.join(
        found.withColumnRenamed("d", "last_seen"), ["company_slug", "last_seen"], "left")
    return joined.select(
        "job_id", "company_slug", "last_seen",
        F.col("next.first.run_id").alias("closing_run_id"),
        F.col("next.first.status").alias("closing_status"),
        F.col("next.event_date").alias("closing_date"),
        F.datediff("next.event_date", "last_seen").alias("days_to_evidence"),
    )
