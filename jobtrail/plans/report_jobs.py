"""Report jobs over an archive folder: history, demand, duplicates, sketches
and graphs.  Each takes (spark, folder) and returns a DataFrame.

Reports over the posting mart read it as a lazy plan; Catalyst drops the
text cleaning and any aggregate a report does not use.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions import utc_date, parse_instant
from jobtrail.operators import data_roles, demand, duplicates, graph, history, learning, replies, search, sketches
from jobtrail.operators.lifecycle import closure_evidence as _closure_evidence
from jobtrail.operators.staging import explode_jobs, hashed_bodies, observations
from jobtrail.plans import models
from jobtrail.sources import tables
from jobtrail.storage import fresh_folder


def _snapshots(spark, folder):
    return tables.board_snapshots(spark, folder)


def _obs(spark, folder):
    return models.stg_job_snapshots(_snapshots(spark, folder))


def _log(spark, folder):
    return models.stg_run_log(tables.run_log(spark, folder))


def _lifecycle(spark, folder):
    return models.int_job_lifecycle(_obs(spark, folder), _log(spark, folder))


def _mart(spark, folder):
    snapshots = _snapshots(spark, folder)
    text = models.int_job_content(models.stg_job_content(snapshots))
    return models.marts_job_postings(models.stg_job_snapshots(snapshots), _log(spark, folder), text)


# -- history -------------------------------------------------------------------

def posting_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type-2 history: one interval per run of dates with the same content hash."""
    return history.version_history(_obs(spark, folder))


def posting_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """What changed between consecutive sightings of each posting."""
    return history.change_log(_obs(spark, folder))


def daily_open_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Per board and date: postings listed, new and vanished."""
    snapshots = _snapshots(spark, folder)
    return history.daily_open_postings(snapshots, models.stg_job_snapshots(snapshots))


def reappearing_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings that vanished from their board's replies and came back."""
    snapshots = _snapshots(spark, folder)
    return history.reappearing_postings(snapshots, models.stg_job_snapshots(snapshots))


def board_migrations(spark: SparkSession, folder: str) -> DataFrame:
    """Postings seen under more than one board slug."""
    return history.board_migrations(_obs(spark, folder))


def company_name_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Board slugs whose displayed company name changed."""
    return history.company_name_changes(_obs(spark, folder))


def daily_closures(spark: SparkSession, folder: str) -> DataFrame:
    """Per date: postings first seen, closed after their last sighting, and open."""
    return history.daily_closures(_lifecycle(spark, folder))


def false_empty_replies(spark: SparkSession, folder: str) -> DataFrame:
    """Empty replies after which a board's old postings return."""
    return replies.false_empty_replies(_snapshots(spark, folder))


def reply_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Fields and types of the boards' latest answers, and whether stored
    snapshots declare them."""
    declared = _snapshots(spark, folder).schema["data"].dataType
    return replies.schema_drift(tables.read_table(spark, folder, "board_replies"), declared)


def stale_open_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Open postings that are open only because their board kept failing."""
    obs = _obs(spark, folder)
    return history.stale_open_postings(
        models.int_job_lifecycle(obs, _log(spark, folder)), obs, tables.run_log(spark, folder))


def closure_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For each closed posting, the successful fetch that proves it closed."""
    log = _log(spark, folder)
    return _closure_evidence(models.int_job_lifecycle(_obs(spark, folder), log), log)


def lifecycle_as_of(spark: SparkSession, folder: str, as_of: _dt.date | None = None) -> DataFrame:
    """The lifecycle as it stood on ``as_of``: only snapshots up to that date
    and fetches whose UTC date is not later.  Defaults to the middle of the span."""
    snapshots = _snapshots(spark, folder)
    raw_log = tables.run_log(spark, folder)
    if as_of is None:
        lo, hi = snapshots.agg(F.min("dt"), F.max("dt")).first()
        as_of = lo + _dt.timedelta(days=(hi - lo).days // 2)
    snaps = snapshots.where(F.col("dt") <= F.lit(as_of))
    log = raw_log.where(utc_date(parse_instant("extracted_at")) <= F.lit(as_of))
    life = models.int_job_lifecycle(models.stg_job_snapshots(snaps), models.stg_run_log(log))
    return life.select("job_id", "first_seen", "last_seen", "is_closed")


# -- demand --------------------------------------------------------------------

def skill_demand_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct postings per week whose raw body mentions each tracked skill."""
    jobs = explode_jobs(_snapshots(spark, folder)).select(
        F.col("job.id").alias("job_id"), "dt", F.col("job.content").alias("content"))
    return demand.skill_demand_by_week(jobs)


def weekly_board_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Per board and week: postings listed, opened and closed, and the net change."""
    return demand.weekly_board_churn(_lifecycle(spark, folder))


def data_role_share_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Share of postings per week whose title names a data role."""
    return demand.data_role_share_by_week(_obs(spark, folder))


def data_role_vocabulary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Which words set data-role postings apart from others, month by month."""
    snapshots = _snapshots(spark, folder)
    return data_roles.vocabulary_by_month(models.stg_job_snapshots(snapshots), models.stg_job_content(snapshots))


def data_role_skill_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Which skills data-role postings ask for together."""
    job = F.col("job")
    return data_roles.skill_pairs(explode_jobs(_snapshots(spark, folder)).select(
        job["id"].alias("job_id"), job["title"].alias("title"), job["content"].alias("content")))


def posting_search(spark: SparkSession, folder: str, query: str = "analytics engineer dbt snowflake", k: int = 50) -> DataFrame:
    """The open postings that match a query best.  The index is stored first;
    ``SearchIndex(spark, root).search`` serves further queries from it."""
    snapshots = _snapshots(spark, folder)
    postings = search.open_postings(models.stg_job_snapshots(snapshots), _log(spark, folder), hashed_bodies(snapshots))
    return search.SearchIndex(spark, fresh_folder(spark, "search_index")).build(postings).search(query, k)


def location_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per advertised place, all and still open."""
    return demand.location_demand(_mart(spark, folder))


def department_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per department name, all and still open."""
    return demand.department_demand(_mart(spark, folder))


def employment_language_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Postings by raw employment type and language."""
    return demand.employment_language_mix(_mart(spark, folder))


def employment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Postings per employment type with the boards' spellings folded together."""
    return demand.employment_type_mix(_mart(spark, folder))


def multi_location_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings listing several places in one location string."""
    return demand.multi_location_postings(_mart(spark, folder))


def internal_job_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Posting ids that share one internal job."""
    jobs = explode_jobs(_snapshots(spark, folder)).select(
        F.col("job.internal_job_id").alias("internal_job_id"),
        F.col("job.id").alias("job_id"), "company_slug", "dt")
    return demand.internal_job_groups(jobs)


def posting_lifetime_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per board: closed and open postings and days observed of the closed."""
    return demand.posting_lifetime_stats(_mart(spark, folder))


def posting_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Kaplan-Meier survival of postings, open ones censored."""
    return demand.survival_curve(_mart(spark, folder))


def first_published_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per board: days from publication to first sighting."""
    snapshots = _snapshots(spark, folder)
    return demand.first_published_lag(_mart(spark, folder), models.stg_job_snapshots(snapshots))


def stub_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Postings whose plain-text body is only a few words."""
    return demand.stub_postings(_mart(spark, folder))


def salary_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Salary ranges and currencies advertised in any version of a posting's
    body, with the first and last date of the version on that board."""
    snapshots = _snapshots(spark, folder)
    text = models.int_job_content(models.stg_job_content(snapshots))
    listed = models.stg_job_snapshots(snapshots).groupBy("job_id", "company_slug", "content_hash").agg(
        F.min("dt").alias("first_seen"), F.max("dt").alias("last_seen"))
    # Each text is searched once, however many postings share it.
    return listed.join(demand.salary_mentions(text, keep=("content_hash",)), "content_hash")


# -- duplicates and sketches ---------------------------------------------------------

def cross_board_duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """The same body text published under several URLs or boards."""
    obs = observations(_snapshots(spark, folder), body=True)
    return duplicates.cross_board_duplicates(obs)


def board_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Passages that a board repeats in most of its postings."""
    snapshots = _snapshots(spark, folder)
    return duplicates.board_boilerplate(
        models.latest_attributes(models.stg_job_snapshots(snapshots)), models.stg_job_content(snapshots))


def whitespace_only_body_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Content hashes stored with raw bodies that differ in white space only."""
    return duplicates.whitespace_only_variants(observations(_snapshots(spark, folder), body=True))


def hash_separator_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Content hashes whose observations disagree on department or office names."""
    return duplicates.hash_separator_collisions(
        observations(_snapshots(spark, folder), body=True))


def near_duplicate_bodies(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of versions whose bodies are near copies by shingle Jaccard."""
    content = models.stg_job_content(_snapshots(spark, folder))
    return duplicates.near_duplicate_pairs(content)


def approx_distinct_postings_by_week(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct postings and boards per week."""
    snapshots = _snapshots(spark, folder)
    return sketches.approx_distinct_by_week(snapshots, models.stg_job_snapshots(snapshots))


def approx_body_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate quantiles of raw body length per board, over versions."""
    snapshots = _snapshots(spark, folder)
    return sketches.body_length_quantiles(
        models.stg_job_content(snapshots), models.stg_job_snapshots(snapshots))


# -- graphs ---------------------------------------------------------------------------

def posting_identity_components(spark: SparkSession, folder: str) -> DataFrame:
    """One identity per connected component of linked posting ids."""
    return graph.identity_components(
        observations(_snapshots(spark, folder), body=True).select(
            "job_id", "internal_job_id", "absolute_url", "content_hash"))


def repost_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Chains of reposts: closed postings followed by a new id with the same title."""
    return graph.repost_chains(_mart(spark, folder))


# -- learned labels ---------------------------------------------------------------------

def role_family_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """A role family for every posting, learned from titles and plain-text bodies."""
    labels, _ = learning.classify_roles(
        _mart(spark, folder).select("job_id", "company_slug", "title", "content_text"))
    return labels


def closure_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """For each open posting, the probability that it closes within seven days."""
    snapshots = _snapshots(spark, folder)
    obs = models.stg_job_snapshots(snapshots)
    life = models.int_job_lifecycle(obs, _log(spark, folder))
    text = models.int_job_content(models.stg_job_content(snapshots))
    scores, _ = learning.forecast_closures(learning.listing_features(obs, life, text))
    return scores
