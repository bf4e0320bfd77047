"""Streams resume from their checkpoints: feeding the files in two installments
gives the same result as one batch over all rows, with no row counted twice."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from jobtrail.plans import crawl_jobs
from jobtrail.plans import warehouse_jobs
from jobtrail.streaming import streams
from tests.compare import spark_rows


def split_table(source: str, name: str, parts: int) -> list[str]:
    """Write the table as ``parts`` files in stored order, in a scratch folder."""
    table = pq.read_table(source)
    folder = tempfile.mkdtemp(prefix=f"{name}-parts-")
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"{name}-{i:02d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_run_log_summary_survives_restart(spark, medium_dir):
    parts = split_table(os.path.join(medium_dir, "run_log.parquet"), "run_log", 5)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    for path in parts[:2]:
        shutil.copy(path, inbox)

    def run():
        stream = streams.run_log_summary_stream(streams.stream_table(
            spark, inbox, "run_log", glob="run_log-*.parquet", max_files_per_trigger=1))
        return streams.run_keyed(spark, stream, root, ["run_id"], streams.RUN_SUMMARY_COLUMNS)

    run()
    for path in parts[2:]:
        shutil.copy(path, inbox)
    resumed = run()
    again = run()
    expected = crawl_jobs.run_failure_gate(spark, medium_dir)
    assert spark_rows(resumed) == spark_rows(expected.select(*resumed.columns))
    assert spark_rows(again) == spark_rows(resumed)


def test_snapshot_ingest_survives_restart(spark, medium_dir):
    parts = split_table(os.path.join(medium_dir, "board_snapshots.parquet"), "board_snapshots", 4)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    # Later files first: rows older than those already loaded must still load.
    for path in parts[2:]:
        shutil.copy(path, inbox)

    def run():
        stream = streams.stream_table(spark, inbox, "board_snapshots",
                                      glob="board_snapshots-*.parquet", max_files_per_trigger=1)
        return streams.ingest_observations(spark, stream, root)

    run()
    for path in parts[:2]:
        shutil.copy(path, inbox)
    loaded = run()
    loaded = run()
    expected = warehouse_jobs.stg_job_snapshots(spark, medium_dir).select(*loaded.columns)
    assert spark_rows(loaded) == spark_rows(expected)


def test_new_versions_take_earliest_date_of_late_rows(spark, medium_dir):
    parts = split_table(os.path.join(medium_dir, "board_snapshots.parquet"), "board_snapshots", 3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    shutil.copy(parts[2], inbox)

    def run():
        stream = streams.new_versions_stream(streams.stream_table(
            spark, inbox, "board_snapshots", glob="board_snapshots-*.parquet"))
        return streams.run_keyed(spark, stream, root, ["content_hash"], streams.NEW_VERSION_COLUMNS)

    run()
    for path in parts[:2]:
        shutil.copy(path, inbox)
    result = run()
    obs = warehouse_jobs.stg_job_snapshots(spark, medium_dir)
    expected = obs.groupBy("content_hash").agg({"dt": "min", "*": "count"}).toDF(
        "content_hash", "first_seen_dt", "sightings")
    assert spark_rows(result) == spark_rows(expected.select(*result.columns))


def test_board_status_keeps_latest_despite_late_rows(spark, medium_dir):
    parts = split_table(os.path.join(medium_dir, "run_log.parquet"), "run_log", 4)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    # Newest files first, then the older ones arrive late.
    for path in parts[2:]:
        shutil.copy(path, inbox)

    def run():
        stream = streams.board_status_stream(streams.stream_table(
            spark, inbox, "run_log", glob="run_log-*.parquet", max_files_per_trigger=1))
        return streams.run_keyed(spark, stream, root, ["slug"], streams.BOARD_STATUS_COLUMNS)

    run()
    for path in parts[:2]:
        shutil.copy(path, inbox)
    result = run()
    batch = streams.board_status_stream(spark.read.parquet(os.path.join(medium_dir, "run_log.parquet")))
    assert spark_rows(result) == spark_rows(batch.select(*result.columns))


def test_listing_windows_count_late_files(spark, medium_dir):
    parts = split_table(os.path.join(medium_dir, "board_snapshots.parquet"), "board_snapshots", 3)
    inbox = tempfile.mkdtemp(prefix="inbox-")
    root = tempfile.mkdtemp(prefix="stream-")
    shutil.copy(parts[2], inbox)

    def run():
        stream = streams.daily_listing_windows_stream(streams.stream_table(
            spark, inbox, "board_snapshots", glob="board_snapshots-*.parquet"))
        return streams.listing_windows(streams.run_keyed(
            spark, stream, root, streams.LISTING_KEYS, [*streams.LISTING_KEYS, "observations"]))

    run()
    for path in parts[:2]:
        shutil.copy(path, inbox)
    result = run()
    obs = warehouse_jobs.stg_job_snapshots(spark, medium_dir)
    exact = obs.groupBy("company_slug", "dt").agg(
        F.count("*").alias("observations"), F.count_distinct("job_id").alias("postings")).toDF(
        "company", "window_start", "observations", "postings")
    assert spark_rows(result) == spark_rows(exact.select(*result.columns))


def test_a_table_of_part_files_streams_like_one_file(spark, medium_dir):
    from jobtrail.streaming import jobs
    folder = tempfile.mkdtemp(prefix="parts-")
    spark.read.parquet(f"{medium_dir}/run_log.parquet").repartition(3).write.parquet(f"{folder}/run_log.parquet")
    for job in (jobs.streaming_run_log_summary, jobs.streaming_board_status):
        whole = job(spark, medium_dir)
        assert spark_rows(job(spark, folder), whole.columns) == spark_rows(whole, whole.columns)


def test_keyed_table_reads_from_its_latest_merged_batch(spark, tmp_path):
    table = streams.KeyedTable(str(tmp_path / "t"), ["k"], merge_every=2)

    def write(batch_id, *rows):
        table.write_batch(spark.createDataFrame(rows, "k string, n long"), batch_id)

    def current():
        return dict(table.current(spark, ["k", "n"]).collect())

    write(0, ("a", 1), (None, 5))
    write(1, ("b", 1))
    write(2, ("a", 2))
    write(3, ("c", 1))
    assert current() == {"a": 2, "b": 1, "c": 1, None: 5}
    # A replay of the batch that merges gives what its latest attempt holds.
    write(3, ("c", 7))
    write(4, ("b", 9))
    assert current() == {"a": 2, "b": 9, "c": 7, None: 5}
    # Batches before the merged one are not read any more.
    write(0, ("never read", 1))
    assert current() == {"a": 2, "b": 9, "c": 7, None: 5}
