"""Seed list, run log and manifest operators: what was fetched, and how well.

All of these aggregate per run, per board or per (board, date).  Those keys
grow with the number of boards and runs, never with posting history, and
every aggregate combines on the map side before it shuffles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions import parse_instant, seconds_between, utc_date
from jobtrail.operators.staging import OK_STATUSES, reply_job_count


# -- seed list -----------------------------------------------------------------

def verified_seeds(seeds: DataFrame) -> DataFrame:
    """Entries the crawler fetches: ``verified`` exactly true.  Slugs are kept
    as stored and repeats stay, because a slug listed twice is fetched twice."""
    return seeds.where(F.col("verified")).select("slug")


def seed_audit(seeds: DataFrame) -> DataFrame:
    """One row per distinct slug (NULL included) flagging entries that will
    misbehave: repeats, missing or non-true flags, untidy slugs."""
    slug = F.col("slug")
    grouped = seeds.groupBy("slug").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("verified")).alias("verified_entries"),
        F.count_if(F.col("verified").isNull()).alias("null_flags"),
    )
    untidy = (slug.isNull() | (slug == "")
              | slug.rlike("(?U)^\\s|\\s$") | (slug != F.lower(slug)))
    return grouped.select(
        "slug", "entries", "verified_entries", "null_flags",
        F.col("verified_entries").alias("fetches_per_run"),
        F.coalesce(untidy, F.lit(True)).alias("untidy"),
    )


# -- runs --------------------------------------------------------------------

def run_summary(raw_log: DataFrame) -> DataFrame:
    """Per run: boards logged (repeats included), failures and the failed slugs
    sorted by code point with repeats kept."""
    failed = F.col("status") == "failed"
    return raw_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged_companies"),
        F.count_if(failed).alias("failed_companies"),
        F.array_sort(F.collect_list(F.when(failed, F.col("slug")))).alias("failed_slugs"),
    )


def failure_gate(counts: DataFrame) -> DataFrame:
    """A run failed when strictly more than half of its logged boards failed."""
    return counts.withColumn(
        "run_failed", 2 * F.col("failed_companies") > F.col("logged_companies"))


def run_failure_gate(raw_log: DataFrame) -> DataFrame:
    counts = raw_log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged_companies"),
        F.count_if(F.col("status") == "failed").alias("failed_companies"),
    )
    return failure_gate(counts)


def run_completeness(manifests: DataFrame) -> DataFrame:
    """A run is whole only when completed and every expected board was logged."""
    whole = ((F.col("status") == "completed")
             & (F.col("logged_companies") == F.col("expected_companies")))
    return manifests.select(
        "run_id", "status",
        F.coalesce(whole, F.lit(False)).alias("is_whole"),
        (F.col("expected_companies") - F.col("logged_companies")).alias("missing_companies"),
    )


def run_timeline(raw_log: DataFrame, manifests: DataFrame) -> DataFrame:
    """When each run started and finished, how long it took and its UTC date."""
    from_log = raw_log.groupBy("run_id").agg(
        F.min(parse_instant("extracted_at")).alias("log_started_at"),
        F.max(parse_instant("logged_at")).alias("last_logged_at"),
    )
    from_manifest = manifests.select(
        "run_id",
        parse_instant("extracted_at").alias("manifest_started_at"),
        parse_instant("completed_at").alias("completed_at"),
    )
    runs = from_log.join(from_manifest, "run_id", "full")
    started = F.coalesce("manifest_started_at", "log_started_at")
    finished = F.coalesce("completed_at", "last_logged_at")
    timed = runs.select(
        "run_id",
        started.alias("started_at"),
        utc_date(started).alias("run_date"),
        "last_logged_at",
        "completed_at",
        seconds_between(started, finished).alias("duration_seconds"),
    )
    per_day = Window.partitionBy("run_date")
    return timed.withColumn("runs_that_day", F.count(F.lit(1)).over(per_day))


# -- board health --------------------------------------------------------------

def board_fetch_health(raw_log: DataFrame) -> DataFrame:
    """Per board: outcome counts, first date, last successful date, the longest
    run of consecutive failed days and whether its latest day failed.

    A day is failed when every fetch of the board that UTC day failed.  Days
    are first reduced to one row per (board, date), so the streak window only
    ever sees one row per calendar day of a board.
    """
    log = raw_log.select(
        "slug", "status", utc_date(parse_instant("extracted_at")).alias("d"))
    is_ok = F.col("status").isin(*OK_STATUSES)
    totals = log.groupBy("slug").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "ok").alias("ok"),
        F.count_if(F.col("status") == "ok_empty").alias("ok_empty"),
        F.count_if(F.col("status") == "failed").alias("failed"),
        F.min("d").alias("first_date"),
        F.max(F.when(is_ok, F.col("d"))).alias("last_ok_date"),
    )
    days = log.groupBy("slug", "d").agg(
        F.bool_and(F.col("status") == "failed").alias("day_failed"))
    order = Window.partitionBy("slug").orderBy("d")
    failed_days = days.where("day_failed").withColumn(
        "island", F.date_sub(F.col("d"), F.row_number().over(order)))
    streaks = failed_days.groupBy("slug", "island").agg(F.count(F.lit(1)).alias("len"))
    longest = streaks.groupBy("slug").agg(F.max("len").alias("longest_failed_streak"))
    latest = days.groupBy("slug").agg(
        F.max(F.struct("d", "day_failed")).alias("last_day"))
    return (totals.join(longest, "slug", "left").join(latest, "slug", "left")
            .select(
                "slug", "runs", "ok", "ok_empty", "failed", "first_date", "last_ok_date",
                F.coalesce("longest_failed_streak", F.lit(0)).cast("long")
                .alias("longest_failed_streak"),
                F.col("last_day.day_failed").alias("currently_failing"),
            ))


def exact_percentiles(df: DataFrame, keys: list[str], value: str,
                      quantiles: dict[str, float]) -> DataFrame:
    """Exact percentiles per group with linear interpolation, the group's size
    and its greatest value.  Equal values are counted before the shuffle."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.percentile(value, q).alias(name) for name, q in quantiles.items()],
        F.max(value).alias(f"max_{value}"),
    )


def fetch_latency_percentiles(raw_log: DataFrame) -> DataFrame:
    """Exact median and 95th percentile of seconds from run start to log row,
    per board and status class ('failed' or 'success')."""
    latencies = raw_log.select(
        "slug",
        F.when(F.col("status") == "failed", F.lit("failed"))
        .when(F.col("status").isin(*OK_STATUSES), F.lit("success")).alias("status_class"),
        seconds_between(parse_instant("extracted_at"), parse_instant("logged_at")).alias("seconds"),
    ).where(F.col("status_class").isNotNull())
    stats = exact_percentiles(latencies, ["slug", "status_class"], "seconds",
                              {"p50": 0.5, "p95": 0.95})
    return stats.select("slug", "status_class", "n", "p50", "p95",
                        F.col("max_seconds").alias("max_seconds"))


# -- archive consistency -----------------------------------------------------------

def snapshot_log_reconciliation(snapshots: DataFrame, raw_log: DataFrame) -> DataFrame:
    """Problem pairs of (run_id, company) between stored replies and the log.

    Both sides are reduced to one row per pair before a full outer join, so
    the join sees at most one row per fetch on each side.
    """
    snaps = snapshots.groupBy("run_id", "company").agg(
        F.count(F.lit(1)).alias("n_snap"),
        F.min(reply_job_count()).alias("min_jobs"),
        F.max(reply_job_count()).alias("max_jobs"),
    )
    ok = F.col("status").isin(*OK_STATUSES)
    logs = raw_log.groupBy("run_id", F.col("slug").alias("company")).agg(
        F.count(F.lit(1)).alias("n_log"),
        F.count_if(ok).alias("n_ok"),
        F.min(F.when(ok, F.col("job_count"))).alias("min_logged"),
        F.max(F.when(ok, F.col("job_count"))).alias("max_logged"),
        F.count_if(ok & F.col("job_count").isNull()).alias("ok_without_count"),
        F.count_if(F.col("status") == "ok").alias("n_ok_status"),
        F.count_if(F.col("status") == "ok_empty").alias("n_empty_status"),
    )
    pairs = snaps.join(logs, ["run_id", "company"], "full")
    has_snap = F.coalesce(F.col("n_snap"), F.lit(0)) > 0
    has_ok = F.coalesce(F.col("n_ok"), F.lit(0)) > 0
    count_mismatch = has_snap & has_ok & (
        (F.col("min_logged") != F.col("max_jobs")) | (F.col("max_logged") != F.col("min_jobs"))
        | (F.col("min_jobs") != F.col("max_jobs")) | (F.col("ok_without_count") > 0))
    status_mismatch = has_snap & (
        ((F.col("n_ok_status") > 0) & (F.col("min_jobs") == 0))
        | ((F.col("n_empty_status") > 0) & (F.col("max_jobs") > 0)))
    problems = F.array_compact(F.array(
        F.when(has_snap & (F.coalesce(F.col("n_log"), F.lit(0)) == 0), F.lit("snapshot_without_log")),
        F.when(has_ok & ~has_snap, F.lit("log_without_snapshot")),
        F.when(count_mismatch, F.lit("count_mismatch")),
        F.when(status_mismatch, F.lit("status_mismatch")),
        F.when(F.col("n_log") > 1, F.lit("repeated_log")),
        F.when(F.col("n_snap") > 1, F.lit("repeated_snapshot")),
    ))
    return pairs.select("run_id", "company", F.explode(problems).alias("problem"))
