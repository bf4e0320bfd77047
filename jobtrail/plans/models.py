"""The six warehouse models as pure DataFrame plans.

::

    raw run log ----> stg_run_log -------> int_job_lifecycle --+
    raw snapshots --> stg_job_snapshots -> (latest attributes) +--> marts_job_postings
    raw snapshots --> stg_job_content ---> int_job_content ----+

Every function takes DataFrames and returns a lazy DataFrame; writing is the
warehouse's job.  Shuffle boundaries are the content hash (deduplication and
the text join) and the job id (lifecycle and latest attributes, which share
one aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import audit_stamp, days_observed
from jobtrail.operators.content import content_text, dedup_content
from jobtrail.operators.lifecycle import (
    LATEST_ATTRIBUTES,
    close_postings,
    job_rollup,
    lifecycle,
)
from jobtrail.operators.staging import (
    OBSERVATION_COLUMNS,
    hashed_bodies,
    observations,
    stage_run_log,
)

MART_COLUMNS = [
    "job_id", "company_slug", "company_name", "title", "absolute_url",
    "employment", "language", "location", "first_published", "departments",
    "offices", "content_text", "content_word_count", "first_seen", "last_seen",
    "is_closed", "days_observed", "dbt_updated_at",
]


def stg_run_log(raw_log: DataFrame) -> DataFrame:
    return stage_run_log(raw_log)


def stg_job_snapshots(snapshots: DataFrame) -> DataFrame:
    return observations(snapshots).select(*OBSERVATION_COLUMNS)


def stg_job_content(snapshots: DataFrame) -> DataFrame:
    return dedup_content(hashed_bodies(snapshots))


def int_job_content(content: DataFrame) -> DataFrame:
    return content_text(content)


def int_job_lifecycle(obs: DataFrame, staged_log: DataFrame) -> DataFrame:
    return lifecycle(obs, staged_log)


def marts_job_postings(obs: DataFrame, staged_log: DataFrame, text: DataFrame,
                       as_of=None) -> DataFrame:
    """One row per posting with its latest attributes, text and lifecycle.

    Lifecycle and latest attributes come from one aggregate per job id; the
    board of the latest observation is the posting's board, so its attributes
    are those of the greatest date within that (job, board).  Text joins on
    the hash and is NULL when the hash has no content row.
    """
    rolled = job_rollup(obs, LATEST_ATTRIBUTES)
    closed = close_postings(rolled, staged_log)
    body = text.select("content_hash", "departments", "offices",
                       "content_text", "content_word_count")
    joined = closed.join(body, "content_hash", "left")
    return joined.select(
        "job_id", "company_slug", "company_name", "title", "absolute_url",
        "employment", "language", "location", "first_published", "departments",
        "offices", "content_text", "content_word_count", "first_seen",
        "last_seen", "is_closed",
        days_observed("first_seen", "last_seen").alias("days_observed"),
        audit_stamp(as_of).alias("dbt_updated_at"),
    )


def latest_attributes(obs: DataFrame) -> DataFrame:
    """Top-1 observation per (job_id, company_slug): greatest dt, then the
    latest extracted_at, then the greatest run_id.

    Written as a max-of-struct aggregate, which combines partially on the map
    side, rather than a window that would gather each group in one task.
    """
    order = ["dt", "extracted_at", "run_id"]
    rest = ["company_name", "absolute_url", "employment", "language", "title",
            "location", "content_hash", "first_published"]
    top = obs.groupBy("job_id", "company_slug").agg(
        F.max(F.struct(*order, *rest)).alias("t"))
    return top.select(
        "job_id", "company_slug", F.col("t.dt").alias("dt"),
        *[F.col("t")[c].alias(c) for c in
          ["company_name", "absolute_url", "employment", "language", "title",
           "location", "content_hash", "first_published"]],
    )
