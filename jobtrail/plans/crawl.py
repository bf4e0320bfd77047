"""One daily extraction run: fetch every verified board, store each reply as
a snapshot, log each outcome, record the run manifest and decide whether the
run failed.

Order matters for the warehouse downstream:

1. the manifest says ``running`` before any work;
2. fetched rows are staged once, because a fetch cannot be repeated and
   Spark may recompute lost partitions;
3. snapshots are committed before any log row vouches for them, so closure
   logic never trusts a successful log row whose reply is missing;
4. log rows are appended, then the manifest is replaced by ``completed``
   with its counts.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.operators.runs import failure_gate, verified_seeds
from jobtrail.sources import raw_archive
from jobtrail.sources.fetch import Transport, board_urls, fetch_status, fetch_urls, http_get

ISO_INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _json_text(col) -> F.Column:
    """A column's value as a JSON literal (quoted and escaped, or null)."""
    return F.regexp_extract(F.to_json(F.struct(col.alias("v"))), '^\\{"v":(.*)\\}$', 1)


def _manifest(spark: SparkSession, run_id: str, started: str, expected: int, status: str,
              completed: str | None = None, logged: int | None = None,
              failed: int | None = None) -> DataFrame:
    return spark.createDataFrame(
        [(run_id, started, expected, status, completed, logged, failed)], raw_archive.MANIFEST_SCHEMA)


def fail_unreadable(replies: DataFrame) -> DataFrame:
    """Give replies whose snapshot line (``value``) no build could read an error.
    They stay among the run's staged fetches, but never reach the snapshots."""
    misfit = F.col("error").isNull() & raw_archive.parsed_reply(F.col("value"))["unreadable"].isNotNull()
    return replies.withColumn("error", F.when(misfit, "the reply's fields have other types than the schema's").otherwise(F.col("error")))


def run_crawl(spark: SparkSession, seeds: DataFrame, url_template: str, root: str, *,
              transport: Transport = http_get, run_id: str | None = None,
              started_at: _dt.datetime | None = None, tasks: int | None = None,
              urls: DataFrame | None = None) -> DataFrame:
    """Run one extraction into the archive under ``root`` and return its
    summary: (run_id, expected_companies, logged_companies, failed_companies,
    run_failed).  ``run_failed`` is the exit status.  ``urls`` (slug, url) takes
    the place of the template where boards have addresses of their own."""
    run_id = run_id or str(uuid.uuid4())
    started_at = started_at or _dt.datetime.now(_dt.timezone.utc)
    started = started_at.astimezone(_dt.timezone.utc).isoformat()
    run_date = started_at.astimezone(_dt.timezone.utc).date()
    expected = verified_seeds(seeds).count()
    raw_archive.write_manifests(_manifest(spark, run_id, started, expected, "running"), root)

    staging = f"{root}/runs/fetched/run_id={run_id}"
    urls = board_urls(seeds, url_template) if urls is None else urls
    written_at = F.date_format(F.current_timestamp(), ISO_INSTANT)
    line = F.concat(
        F.lit('{"run_id":'), _json_text(F.lit(run_id)),
        F.lit(',"company":'), _json_text(F.col("slug")),
        F.lit(',"extracted_at":'), _json_text(written_at),
        F.lit(',"data":'), F.col("payload"), F.lit("}"))
    replies = fetch_urls(urls, transport, tasks=tasks).select("*", F.lit(run_date).alias("dt"), line.alias("value"))
    fetch_status(fail_unreadable(replies)).write.mode("overwrite").parquet(staging)
    fetched = spark.read.parquet(staging)

    lines = fetched.where(F.col("status") != "failed").select("dt", "value")
    (lines.write.mode("append").partitionBy("dt").option("compression", "gzip")
     .text(f"{root}/{raw_archive.SNAPSHOT_DIR}"))

    log_rows = fetched.select(
        F.lit(run_id).alias("run_id"), F.lit(started).alias("extracted_at"),
        F.date_format("fetched_at", ISO_INSTANT).alias("logged_at"),
        "slug", "status", "job_count", "error")
    raw_archive.append_run_log(log_rows, root)

    counts = fetched.agg(F.count(F.lit(1)).alias("logged"),
                         F.count_if(F.col("status") == "failed").alias("failed")).first()
    completed = _dt.datetime.now(_dt.timezone.utc).isoformat()
    raw_archive.write_manifests(_manifest(spark, run_id, started, expected, "completed",
                                          completed, counts["logged"], counts["failed"]), root)
    summary = spark.createDataFrame(
        [(run_id, expected, counts["logged"], counts["failed"])],
        "run_id string, expected_companies bigint, logged_companies bigint, failed_companies bigint")
    return failure_gate(summary)
