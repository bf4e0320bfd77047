"""Crawler-side jobs over an archive folder: seeds, runs, board health and
archive sync.  Each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.operators import archive, runs
from jobtrail.sources import raw_archive, tables
from jobtrail.sources.sync import copy_planned, sync_archive
from jobtrail.storage import fresh_folder


def verified_seed_slugs(spark: SparkSession, folder: str) -> DataFrame:
    """Seed entries the crawler fetches, exactly as stored, repeats kept."""
    return runs.verified_seeds(tables.board_seeds(spark, folder))


def seed_list_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Seed entries that will misbehave: repeats, missing flags, untidy slugs."""
    return runs.seed_audit(tables.board_seeds(spark, folder))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: boards logged and which failed."""
    return runs.run_summary(tables.run_log(spark, folder))


def run_failure_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: whether strictly more than half of its logged boards failed."""
    return runs.run_failure_gate(tables.run_log(spark, folder))


def run_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Whole runs versus aborted or partial ones, by their manifests."""
    return runs.run_completeness(tables.run_manifests(spark, folder))


def run_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Start, finish, duration and UTC date of every run."""
    return runs.run_timeline(tables.run_log(spark, folder), tables.run_manifests(spark, folder))


def board_fetch_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per board: fetch record, last success and longest failed streak."""
    return runs.board_fetch_health(tables.run_log(spark, folder))


def fetch_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median and 95th percentile of fetch-and-store seconds per board."""
    return runs.fetch_latency_percentiles(tables.run_log(spark, folder))


def snapshot_log_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Problem pairs between stored replies and the run log, written as a
    quarantine report and read back."""
    problems = runs.snapshot_log_reconciliation(
        tables.board_snapshots(spark, folder), tables.run_log(spark, folder))
    target = fresh_folder(spark, "quarantine")
    problems.write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def archive_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Local raw files the archive covers, with their base64 MD5."""
    return archive.archive_listing(tables.local_files(spark, folder))


def archive_upload_sync(spark: SparkSession, folder: str, local_root: str | None = None,
                        remote_root: str | None = None) -> DataFrame:
    """Upload or skip for each candidate local file.  With the two roots that
    the listings describe, the uploads are copied too, and a failed copy raises
    ``SyncFailed``."""
    local, remote = tables.local_files(spark, folder), tables.remote_objects(spark, folder)
    if local_root and remote_root:
        copy_planned(spark, local, remote, local_root, remote_root, fresh_folder(spark, "copied_files"),
                     pattern=archive.CANDIDATE_PATTERN, mutable=archive.MUTABLE_PATTERN)
    return archive.sync_plan(local, remote)


def archive_sync_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of the upload decision for one sync, and whether it passes."""
    return archive.sync_summary(tables.local_files(spark, folder),
                                tables.remote_objects(spark, folder))


def archive_integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every local and remote file compared by checksum and size."""
    return archive.integrity_report(tables.local_files(spark, folder),
                                    tables.remote_objects(spark, folder))


def archive_backup_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Store the crawler's tables as a raw archive, copy it to a second folder, and
    report what each run has there.  Only the copy is read for the report."""
    root, copy = fresh_folder(spark, "raw_archive"), fresh_folder(spark, "archive_copy")
    raw_archive.write_archive(
        tables.board_snapshots(spark, folder), tables.run_log(spark, folder),
        tables.run_manifests(spark, folder), root)
    sync_archive(spark, root, copy, fresh_folder(spark, "copied_files"))
    return raw_archive.archive_contents(spark, copy)


def raw_archive_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store snapshots, run-log rows and manifests in the raw archive layout
    under a fresh folder, then read the snapshot folder back: one row per
    (run_id, company) with its date from the folder and its job count."""
    root = fresh_folder(spark, "raw_archive")
    raw_archive.write_archive(
        tables.board_snapshots(spark, folder), tables.run_log(spark, folder),
        tables.run_manifests(spark, folder), root)
    return raw_archive.stored_reply_counts(raw_archive.read_snapshots(spark, root))
