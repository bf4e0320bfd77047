"""Closure scenarios on made-up boards: absence is not closure."""

from __future__ import annotations

from jobtrail.operators.content import content_text
from jobtrail.plans import models
from tests.builders import job, log_row, run_log, snapshot, snapshots


def lifecycle_of(spark, snaps, logs):
    obs = models.stg_job_snapshots(snapshots(spark, snaps))
    life = models.int_job_lifecycle(obs, models.stg_run_log(run_log(spark, logs)))
    return {r["job_id"]: r for r in life.collect()}


DAY1 = [snapshot("r1", "acme", "2024-01-01T06:00:00+00:00", [job(1)], "2024-01-01")]


def test_later_ok_fetch_without_posting_closes_it(spark):
    snaps = DAY1 + [snapshot("r2", "acme", "2024-01-02T06:00:00+00:00", [job(2)], "2024-01-02")]
    logs = [log_row("r1", "acme", "2024-01-01T06:00:00+00:00", "ok", 1),
            log_row("r2", "acme", "2024-01-02T06:00:00+00:00", "ok", 1)]
    life = lifecycle_of(spark, snaps, logs)
    assert life[1]["is_closed"] is True and life[2]["is_closed"] is False


def test_empty_board_closes_everything(spark):
    snaps = DAY1 + [snapshot("r2", "acme", "2024-01-02T06:00:00+00:00", [], "2024-01-02")]
    logs = [log_row("r2", "acme", "2024-01-02T06:00:00+00:00", "ok_empty", 0)]
    assert lifecycle_of(spark, snaps, logs)[1]["is_closed"] is True


def test_failed_fetch_or_missing_log_closes_nothing(spark):
    logs = [log_row("r2", "acme", "2024-01-02T06:00:00+00:00", "failed")]
    assert lifecycle_of(spark, DAY1, logs)[1]["is_closed"] is False
    assert lifecycle_of(spark, DAY1, [])[1]["is_closed"] is False


def test_second_run_same_day_closes_nothing(spark):
    logs = [log_row("r1b", "acme", "2024-01-01T18:00:00+00:00", "ok", 0)]
    assert lifecycle_of(spark, DAY1, logs)[1]["is_closed"] is False


def test_next_run_still_same_utc_day_closes_nothing(spark):
    logs = [log_row("r2", "acme", "2024-01-02T00:30:00+02:00", "ok", 0)]
    assert lifecycle_of(spark, DAY1, logs)[1]["is_closed"] is False


def test_reappearing_posting_is_one_open_span(spark):
    snaps = DAY1 + [
        snapshot("r2", "acme", "2024-01-02T06:00:00+00:00", [], "2024-01-02"),
        snapshot("r3", "acme", "2024-01-03T06:00:00+00:00", [job(1)], "2024-01-03"),
    ]
    logs = [log_row("r2", "acme", "2024-01-02T06:00:00+00:00", "ok_empty", 0),
            log_row("r3", "acme", "2024-01-03T06:00:00+00:00", "ok", 1)]
    obs = models.stg_job_snapshots(snapshots(spark, snaps))
    log = models.stg_run_log(run_log(spark, logs))
    text = content_text(models.stg_job_content(snapshots(spark, snaps)))
    row = models.marts_job_postings(obs, log, text).first()
    assert (row["is_closed"], row["days_observed"]) == (False, 3)


def test_posting_without_content_row_keeps_its_row(spark):
    snaps = DAY1
    obs = models.stg_job_snapshots(snapshots(spark, snaps))
    log = models.stg_run_log(run_log(spark, []))
    empty_text = content_text(models.stg_job_content(snapshots(spark, snaps))).limit(0)
    row = models.marts_job_postings(obs, log, empty_text).first()
    assert row["job_id"] == 1 and row["content_text"] is None and row["departments"] is None
