"""Staging: typed run log, narrow observation history and fetch outcomes.

Observations are one row per element of ``data.jobs`` in each stored board
reply.  They are produced by a narrow ``explode`` (no shuffle), and every
derived column is a JVM expression, so staging scales with the number of map
tasks.  Only the nested job fields a caller asks for are read from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import content_hash, parse_instant, sorted_names, split_locations

OK_STATUSES = ("ok", "ok_empty")

OBSERVATION_COLUMNS = [
    "run_id", "company_slug", "dt", "extracted_at", "company_name",
    "absolute_url", "employment", "language", "job_id", "title", "location",
    "updated_at", "first_published", "content_hash",
]

RUN_LOG_COLUMNS = [
    "run_id", "company_slug", "status", "job_count", "error", "run_started_at",
]


def stage_run_log(raw_log: DataFrame) -> DataFrame:
    """One typed row per fetch outcome; the run start becomes an instant.

    The slug is kept exactly as logged and the status is passed through.
    """
    return raw_log.select(
        "run_id",
        F.col("slug").alias("company_slug"),
        "status",
        F.col("job_count").cast("long").alias("job_count"),
        "error",
        parse_instant("extracted_at").alias("run_started_at"),
    )


def explode_jobs(snapshots: DataFrame) -> DataFrame:
    """One row per listed posting: the reply's envelope plus the ``job`` struct.

    An empty or NULL job list gives no row; a reply stored twice gives its
    postings twice.
    """
    return snapshots.select(
        "run_id",
        F.col("company").alias("company_slug"),
        F.col("extracted_at").alias("extracted_at_text"),
        "dt",
        F.explode("data.jobs").alias("job"),
    )


def _hash_of(job) -> F.Column:
    return content_hash(
        job["title"], job["content"], job["location"]["name"],
        job["departments"], job["offices"], job["absolute_url"])


def observations(snapshots: DataFrame, *, body: bool = False) -> DataFrame:
    """Narrow observation history with split locations and a content hash.

    With ``body=True`` the raw ``content``, the sorted ``departments`` and
    ``offices`` names and the ``internal_job_id`` are appended.
    """
    jobs = explode_jobs(snapshots)
    job = F.col("job")
    cols = [
        "run_id",
        "company_slug",
        "dt",
        parse_instant("extracted_at_text").alias("extracted_at"),
        job["company_name"].alias("company_name"),
        job["absolute_url"].alias("absolute_url"),
        job["employment"].alias("employment"),
        job["language"].alias("language"),
        job["id"].alias("job_id"),
        job["title"].alias("title"),
        split_locations(job["location"]["name"]).alias("location"),
        parse_instant(job["updated_at"]).alias("updated_at"),
        parse_instant(job["first_published"]).alias("first_published"),
        _hash_of(job).alias("content_hash"),
    ]
    if body:
        cols += [
            job["content"].alias("content"),
            sorted_names(job["departments"]).alias("departments"),
            sorted_names(job["offices"]).alias("offices"),
            job["internal_job_id"].alias("internal_job_id"),
        ]
    return jobs.select(*cols)


def hashed_bodies(snapshots: DataFrame) -> DataFrame:
    """Just what content loading needs: hash, date, raw body and sorted names."""
    jobs = explode_jobs(snapshots)
    job = F.col("job")
    return jobs.select(
        _hash_of(job).alias("content_hash"),
        "dt",
        job["content"].alias("content"),
        sorted_names(job["departments"]).alias("departments"),
        sorted_names(job["offices"]).alias("offices"),
    )


def reply_job_count(jobs: str = "data.jobs") -> F.Column:
    """Number of postings in a reply; 0 when the job list is NULL or empty.

    (``size`` of a NULL list is -1 under legacy settings, so NULL is tested first.)
    """
    return F.when(F.col(jobs).isNull(), F.lit(0)).otherwise(F.size(jobs)).cast("long")


def fetch_outcomes(snapshots: DataFrame) -> DataFrame:
    """Status and job count per stored reply, as the crawler logs them.

    Replies stored twice count once: the key (run_id, company) is reduced by
    an aggregate that combines on the map side before it shuffles.
    """
    counted = snapshots.select("run_id", "company", reply_job_count().alias("n"))
    per_reply = counted.groupBy("run_id", "company").agg(F.max("n").alias("job_count"))
    return per_reply.select(
        "run_id", "company",
        F.when(F.col("job_count") > 0, F.lit("ok")).otherwise(F.lit("ok_empty")).alias("status"),
        "job_count",
    )
