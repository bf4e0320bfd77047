"""Structured Streaming jobs over the run log and the snapshot archive.

Tables arrive as Parquet files in a folder and are read as file streams.
Every query keeps its progress and aggregation state in a checkpoint, so a
stopped query resumes where it left off and never counts a file twice.

Aggregates run in update mode without a lateness cut-off: a late row (one
stored after rows of later runs or dates) still counts.  Each micro-batch's
updated rows go to a keyed table through ``foreachBatch``; a batch is written
to its own ``batch_id`` partition with overwrite, so a batch replayed after a
failure replaces its own output instead of duplicating it.  The current
result is the newest row per key.  Every so many batches, that result is stored as
a merged batch, and readers start from the latest one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions import parse_instant, utc_date
from jobtrail.operators.staging import OK_STATUSES, observations

OBSERVATION_STREAM_COLUMNS = [
    "run_id", "company_slug", "dt", "job_id", "title", "location", "content_hash", "extracted_at",
]


def stream_table(spark: SparkSession, folder: str, name: str, *, glob: str | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the table's Parquet files in ``folder`` as a file stream.

    The table is one file ``<name>.parquet`` or a folder of that name with part
    files; ``glob`` selects other files in ``folder`` instead.  The schema is
    taken from the files already present.
    """
    if glob is None:
        # A pattern, because a stream takes a single file only by a pattern.
        path = f"{folder.rstrip('/')}/{name}.parque[t]"
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)
    pattern = glob
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


@dataclass
class KeyedTable:
    """A table of per-key results, updated one micro-batch at a time.

    Batches lie in partitions ``merged=0/batch_id=N``.  After every ``merge_every``
    batches the newest row of every key goes to ``merged=1/batch_id=N``, so a read
    covers that partition and the batches after it, however long the stream has run.
    Older partitions are not removed; nothing reads them any more.
    """

    path: str
    keys: list[str]
    merge_every: int = 50

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch, 0, batch_id)
        if (batch_id + 1) % self.merge_every == 0:
            # A replayed batch must not see what a later one had stored.
            self._write(self._newest(batch.sparkSession, batch.columns, batch_id), 1, batch_id)

    def _write(self, rows: DataFrame, merged: int, batch_id: int) -> None:
        (rows.withColumn("merged", F.lit(merged)).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("merged", "batch_id").parquet(self.path))

    def _newest(self, spark: SparkSession, columns: list[str], until: int | None = None) -> DataFrame:
        rows = spark.read.parquet(self.path)
        if until is not None:
            # The merged batch of this number may be left from an attempt that failed.
            rows = rows.where((F.col("batch_id") < until) | (F.col("batch_id") == until) & (F.col("merged") == 0))
        start = rows.where("merged = 1").agg(F.max("batch_id")).first()[0]
        if start is not None:
            rows = rows.where((F.col("batch_id") > start) | (F.col("batch_id") == start) & (F.col("merged") == 1))
        value_cols = [c for c in columns if c not in self.keys]
        newest = rows.groupBy(*self.keys).agg(
            F.max(F.struct("batch_id", *value_cols)).alias("v"))
        return newest.select(*self.keys, *[F.col("v")[c].alias(c) for c in value_cols]).select(*columns)

    def current(self, spark: SparkSession, columns: list[str]) -> DataFrame:
        """The newest row of every key."""
        return self._newest(spark, columns)


def run_until_caught_up(query_df: DataFrame, sink: KeyedTable | None, checkpoint: str, *,
                        output_path: str | None = None, partition_by: str | None = None,
                        mode: str = "update") -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop.  A later call resumes from the checkpoint."""
    writer = query_df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if sink is not None:
        writer = writer.outputMode(mode).foreachBatch(sink.write_batch)
    else:
        writer = writer.outputMode("append").format("parquet").option("path", output_path)
        if partition_by:
            writer = writer.partitionBy(partition_by)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# -- run log -------------------------------------------------------------------

RUN_SUMMARY_COLUMNS = ["run_id", "logged_companies", "failed_companies", "run_failed"]


def run_log_summary_stream(log_stream: DataFrame) -> DataFrame:
    """Per run: rows logged and failures, as rows stream in."""
    counts = log_stream.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("logged_companies"),
        F.count_if(F.col("status") == "failed").alias("failed_companies"))
    return counts.withColumn("run_failed", 2 * F.col("failed_companies") > F.col("logged_companies"))


BOARD_STATUS_COLUMNS = ["slug", "last_status", "last_logged_at", "last_ok_at"]


def board_status_stream(log_stream: DataFrame) -> DataFrame:
    """Each board's latest fetch status by logged_at (ties: greatest status)
    and its latest successful fetch.  An older late row never wins."""
    logged = log_stream.select("slug", "status", parse_instant("logged_at").alias("logged_at"))
    latest = logged.groupBy("slug").agg(
        F.max(F.struct("logged_at", "status")).alias("last"),
        F.max(F.when(F.col("status").isin(*OK_STATUSES), F.col("logged_at"))).alias("last_ok_at"))
    return latest.select(
        "slug", F.col("last.status").alias("last_status"),
        F.col("last.logged_at").alias("last_logged_at"), "last_ok_at")


# -- snapshots -------------------------------------------------------------------

NEW_VERSION_COLUMNS = ["content_hash", "first_seen_dt", "sightings"]


def new_versions_stream(snapshot_stream: DataFrame) -> DataFrame:
    """Per content hash: earliest date and number of sightings; a late row
    with an earlier date moves the first date back."""
    obs = observations(snapshot_stream).select("content_hash", "dt")
    return obs.groupBy("content_hash").agg(
        F.min("dt").alias("first_seen_dt"), F.count(F.lit(1)).alias("sightings"))


LISTING_KEYS = ["company", "window_start", "job_id"]


def daily_listing_windows_stream(snapshot_stream: DataFrame) -> DataFrame:
    """Sightings of each posting in event-time one-day windows of each board.

    Windows are keyed by the reply's date as midnight UTC, so window bounds
    do not depend on the session time zone.  No lateness cut-off is applied,
    so late files still land in their window.  State is one count for each board,
    day and posting, so a large board's day spreads over tasks.
    """
    obs = observations(snapshot_stream).select(
        F.col("company_slug").alias("company"), "job_id",
        F.timestamp_seconds(F.unix_date("dt").cast("long") * 86400).alias("event_time"))
    return obs.groupBy("company", F.window("event_time", "1 day").alias("w"), "job_id").agg(
        F.count(F.lit(1)).alias("observations")).select(
        "company", utc_date(F.col("w.start")).alias("window_start"), "job_id", "observations")


def listing_windows(sightings: DataFrame) -> DataFrame:
    """Observations and distinct postings of each board and day."""
    return sightings.groupBy("company", "window_start").agg(
        F.sum("observations").alias("observations"), F.count("job_id").alias("postings"))


def observation_stream(snapshot_stream: DataFrame) -> DataFrame:
    """Stateless staging of each arriving reply into observations."""
    return observations(snapshot_stream).select(*OBSERVATION_STREAM_COLUMNS)


# -- runners ------------------------------------------------------------------------

def run_keyed(spark: SparkSession, stream: DataFrame, root: str, keys: list[str],
              columns: list[str]) -> DataFrame:
    """Run an aggregating stream into a keyed table under ``root`` and return
    the current result."""
    table = KeyedTable(f"{root}/table", keys)
    run_until_caught_up(stream, table, f"{root}/checkpoint")
    return table.current(spark, columns)


def ingest_observations(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Append staged observations to a table partitioned by ``dt`` through the
    exactly-once file sink; return the table as committed."""
    run_until_caught_up(observation_stream(stream), None, f"{root}/checkpoint",
                        output_path=f"{root}/observations", partition_by="dt")
    return spark.read.parquet(f"{root}/observations").select(*OBSERVATION_STREAM_COLUMNS)

