"""Streaming jobs over an archive folder.  Each takes (spark, folder) and returns
the current result of its stream.

A table's rows arrive in two deliveries.  The stream runs until it has caught up
with the first, stops, and later resumes from its checkpoint with the second, as a
scheduled job does from day to day.  Deliveries, state and progress live under a
fresh folder of the session's shared root.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.sources.tables import read_table
from jobtrail.storage import fresh_folder
from jobtrail.streaming import streams


def in_deliveries(spark: SparkSession, folder: str, name: str, key: str, run: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Deliver a table in two parts, split by a hash of ``key``, and call
    ``run(stream, root)`` after each; the last result is returned."""
    table, root = read_table(spark, folder, name), fresh_folder(spark, f"stream_{name}")
    result = None
    for part in (0, 1):
        table.where(F.pmod(F.xxhash64(key), F.lit(2)) == part).write.mode("append").parquet(f"{root}/arrived/{name}.parquet")
        result = run(streams.stream_table(spark, f"{root}/arrived", name), root)
    return result


def streaming_run_log_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-run outcome counts maintained as run-log rows stream in."""
    return in_deliveries(spark, folder, "run_log", "slug", lambda rows, root: streams.run_keyed(
        spark, streams.run_log_summary_stream(rows), root, ["run_id"], streams.RUN_SUMMARY_COLUMNS))


def streaming_board_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each board's latest fetch status, kept current as run-log rows stream in."""
    return in_deliveries(spark, folder, "run_log", "run_id", lambda rows, root: streams.run_keyed(
        spark, streams.board_status_stream(rows), root, ["slug"], streams.BOARD_STATUS_COLUMNS))


def streaming_new_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Each posting version once, with its earliest date and sightings."""
    return in_deliveries(spark, folder, "board_snapshots", "run_id", lambda rows, root: streams.run_keyed(
        spark, streams.new_versions_stream(rows), root, ["content_hash"], streams.NEW_VERSION_COLUMNS))


def streaming_daily_listing_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event-time windows of listed postings per board."""
    return streams.listing_windows(in_deliveries(spark, folder, "board_snapshots", "run_id", lambda rows, root: streams.run_keyed(
        spark, streams.daily_listing_windows_stream(rows), root, streams.LISTING_KEYS, [*streams.LISTING_KEYS, "observations"])))


def streaming_snapshot_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Observation table loaded from the snapshot stream, partitioned by dt."""
    return in_deliveries(spark, folder, "board_snapshots", "run_id", lambda rows, root: streams.ingest_observations(spark, rows, root))
