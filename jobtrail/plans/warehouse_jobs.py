"""Warehouse jobs over an archive folder: each takes (spark, folder) and
returns a DataFrame.

``folder`` holds the crawler's tables as Parquet (``board_snapshots``,
``run_log`` ...).  Jobs that must store tables write them under a fresh
folder of the session's shared root (see ``jobtrail.storage``) and return
what they read back, so the result's lineage starts at the stored files.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators.content import CONTENT_COLUMNS, decode_entities, new_content
from jobtrail.operators.staging import fetch_outcomes as _fetch_outcomes
from jobtrail.operators.staging import hashed_bodies
from jobtrail.plans import models
from jobtrail.plans.warehouse import CHECK_REPORT, Warehouse
from jobtrail.sources import tables
from jobtrail.storage import fresh_folder


def _obs(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_job_snapshots(tables.board_snapshots(spark, folder))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_run_log(tables.run_log(spark, folder))


def _content(spark: SparkSession, folder: str) -> DataFrame:
    return models.stg_job_content(tables.board_snapshots(spark, folder))


# -- staging ------------------------------------------------------------------

def stg_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed run log: one row per fetch outcome with the run start as an instant."""
    return _log(spark, folder)


def stg_job_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Observation history, written partitioned by ``dt`` and read back."""
    wh = Warehouse(spark, fresh_folder(spark, "stg_job_snapshots"))
    wh.load_observations(tables.board_snapshots(spark, folder))
    return wh.read("stg_job_snapshots")


def stg_job_content(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting version once, loaded insert-only into a content table."""
    wh = Warehouse(spark, fresh_folder(spark, "stg_job_content"))
    wh.load_content(tables.board_snapshots(spark, folder))
    return wh.read("stg_job_content")


def new_content_hashes(spark: SparkSession, folder: str, mark=None) -> DataFrame:
    """Versions first seen on or after ``mark`` that the stored content lacks.

    The stored table is the content of every row before the mark; the new rows
    are appended to it and returned.  Without a mark, the middle date of the
    archive's span is used.
    """
    snapshots = tables.board_snapshots(spark, folder)
    if mark is None:
        mark = middle_date(snapshots)
    wh = Warehouse(spark, fresh_folder(spark, "new_content_hashes"))
    wh.load_content(snapshots.where(F.col("dt") < F.lit(mark)))
    stored = wh.read("stg_job_content")
    if stored is None:
        stored = spark.createDataFrame([], "content_hash string")
    batch = hashed_bodies(snapshots.where(F.col("dt") >= F.lit(mark)))
    added = new_content(batch, stored).select(*CONTENT_COLUMNS)
    # Stage the new rows first: appending while the same plan still reads the
    # stored table must not let the plan see its own output.
    staged = f"{wh.root}/_new_rows"
    added.write.mode("overwrite").parquet(staged)
    new_rows = spark.read.parquet(staged)
    new_rows.write.mode("append").parquet(wh.path("stg_job_content"))
    return new_rows.select("content_hash", "first_seen_dt", "content")


def middle_date(snapshots: DataFrame) -> _dt.date:
    """The date halfway through the span of stored replies."""
    lo, hi = snapshots.agg(F.min("dt"), F.max("dt")).first()
    return lo + _dt.timedelta(days=(hi - lo).days // 2)


def fetch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch status and job count per stored reply, as the crawler logs it."""
    return _fetch_outcomes(tables.board_snapshots(spark, folder))


# -- derived models -----------------------------------------------------------

def int_job_content(spark: SparkSession, folder: str) -> DataFrame:
    """Plain text of each posting version with character and word counts."""
    return models.int_job_content(_content(spark, folder))


def int_job_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First seen, last seen and closure per posting."""
    return models.int_job_lifecycle(_obs(spark, folder), _log(spark, folder))


def marts_job_postings(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """One row per posting with latest attributes, plain text and lifecycle."""
    text = models.int_job_content(_content(spark, folder))
    return models.marts_job_postings(_obs(spark, folder), _log(spark, folder), text, as_of)


def latest_posting_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Attributes of the most recent observation per (job_id, company_slug)."""
    return models.latest_attributes(_obs(spark, folder))


def body_entity_decode(spark: SparkSession, folder: str) -> DataFrame:
    """One layer of HTML entity decoding over each stored raw body."""
    return decode_entities(_content(spark, folder))


# -- whole-warehouse builds ---------------------------------------------------

def warehouse_full_build(spark: SparkSession, folder: str, as_of=None) -> DataFrame:
    """Build all six models and the check report from the whole archive and
    return the stored posting mart."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.full_build(tables.board_snapshots(spark, folder), tables.run_log(spark, folder), as_of)
    return wh.read("marts_job_postings")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 22 declared checks over a full build, one row each with its failures."""
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.full_build(tables.board_snapshots(spark, folder), tables.run_log(spark, folder))
    return wh.read(CHECK_REPORT)


def warehouse_incremental_build(spark: SparkSession, folder: str, cut=None) -> DataFrame:
    """Build from the rows before ``cut``, then advance from the stored marks
    with every row; return the observation table after the advance."""
    snapshots = tables.board_snapshots(spark, folder)
    raw_log = tables.run_log(spark, folder)
    if cut is None:
        cut = middle_date(snapshots)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.advance(snapshots.where(F.col("dt") < F.lit(cut)), raw_log)
    wh.advance(snapshots, raw_log)
    return wh.read("stg_job_snapshots")


def warehouse_backfill(spark: SparkSession, folder: str, late: _dt.date = _dt.date(2024, 9, 25)) -> DataFrame:
    """Build without the snapshots of one date, load them afterwards as a late
    delivery, and return each posting's span in the stored observations."""
    snapshots = tables.board_snapshots(spark, folder)
    raw_log = tables.run_log(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.full_build(snapshots.where(F.col("dt") != F.lit(late)), raw_log)
    wh.backfill(snapshots, raw_log, [late])
    dates = wh.read("stg_job_snapshots").groupBy("job_id").agg(F.count_distinct("dt").alias("observed_dates"))
    return wh.read("int_job_lifecycle").join(dates, "job_id").select(
        "job_id", "company_slug", "first_seen", "last_seen", "observed_dates", "is_closed")


def warehouse_daily_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Advance the warehouse one snapshot date at a time, as the daily schedule
    does, running the checks after each step; return the final lifecycle."""
    snapshots = tables.board_snapshots(spark, folder)
    raw_log = tables.run_log(spark, folder)
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    wh.daily_replay(snapshots, raw_log)
    return wh.read("int_job_lifecycle").select("job_id", "first_seen", "last_seen", "is_closed")


def warehouse_rebuild_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A build stopped after the staging tables were written for all dates but
    the last is run again on every row; the marts then equal one clean build."""
    snapshots = tables.board_snapshots(spark, folder)
    raw_log = tables.run_log(spark, folder)
    last = snapshots.agg(F.max("dt")).first()[0]
    wh = Warehouse(spark, fresh_folder(spark, "warehouse"))
    partial = snapshots.where(F.col("dt") < F.lit(last))
    wh.load_content(partial)
    wh.load_observations(partial)
    wh.resume_after_stop(snapshots, raw_log)
    return wh.read("marts_job_postings").select(
        "job_id", "company_slug", "first_seen", "last_seen", "is_closed",
        "days_observed", "title", "absolute_url")


def content_load_diff(spark: SparkSession, snapshots: DataFrame, root: str) -> DataFrame:
    """Content rows where loading day by day stores a different raw body than
    a full rebuild, and whether the two agree once white space is collapsed.

    The day-by-day table is loaded insert-only under ``root``: each date's
    load takes the rows from the content mark up to that date, and each new
    hash keeps the smallest body of the load that first stored it.
    """
    from jobtrail.functions import collapse_ws_plain

    dates = [r[0] for r in snapshots.select("dt").distinct().orderBy("dt").collect()]
    wh = Warehouse(spark, root)
    for day in dates:
        wh.load_content(snapshots.where(F.col("dt") <= F.lit(day)), wh.content_mark())
    daily = wh.read("stg_job_content").select(
        "content_hash", F.col("content").alias("daily_content"))
    full = models.stg_job_content(snapshots).select(
        "content_hash", F.col("content").alias("full_content"))
    both = full.join(daily, "content_hash", "inner")
    return both.where(~F.col("full_content").eqNullSafe(F.col("daily_content"))).select(
        "content_hash", "full_content", "daily_content",
        collapse_ws_plain("full_content").eqNullSafe(collapse_ws_plain("daily_content"))
        .alias("same_collapsed"),
    )


def full_vs_incremental_content_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Content rows where a day-by-day load stores a different raw body than a
    full rebuild, and whether the two differ in white space only."""
    return content_load_diff(spark, tables.board_snapshots(spark, folder),
                             fresh_folder(spark, "daily_content"))
