"""Run, board and seed reports worked out by hand on a few made-up log rows."""

from __future__ import annotations

import datetime as dt

from jobtrail.operators import runs
from jobtrail.operators.lifecycle import closure_evidence
from jobtrail.operators.staging import stage_run_log
from tests.builders import RUN_LOG_SCHEMA, job, log_row, run_log, snapshot, snapshots


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)


def at(n: int, hour: int = 6) -> str:
    return f"2024-01-{n:02d}T{hour:02d}:00:00+00:00"


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_seed_entries_that_misbehave(spark):
    seeds = spark.createDataFrame(
        [("acme", True), ("acme", True), ("acme", None), ("Zoo", True), (" x", False), ("", True), (None, None)], "slug string, verified boolean")
    assert rows(runs.seed_audit(seeds)) == sorted([
        ("acme", 3, 2, 1, 2, False), ("Zoo", 1, 1, 0, 1, True), (" x", 1, 0, 0, 0, True), ("", 1, 1, 0, 1, True), (None, 1, 0, 1, 0, True)], key=repr)
    assert sorted(r[0] for r in runs.verified_seeds(seeds).collect()) == ["", "Zoo", "acme", "acme"]


def test_a_run_fails_when_more_than_half_of_its_boards_do(spark):
    log = run_log(spark, [log_row("r1", "b", at(1), "failed"), log_row("r1", "a", at(1), "ok", 2),
                          log_row("r2", "b", at(2), "failed"), log_row("r2", "a", at(2), "failed"), log_row("r2", "a", at(2), "ok_empty", 0)])
    assert rows(runs.run_failure_gate(log)) == [("r1", 2, 1, False), ("r2", 3, 2, True)]
    assert rows(runs.run_summary(log)) == [("r1", 2, 1, ["b"]), ("r2", 3, 2, ["a", "b"])]


def test_runs_that_are_whole(spark):
    manifests = spark.createDataFrame(
        [("r1", "completed", 3, 3), ("r2", "completed", 3, 2), ("r3", "running", 3, 3), ("r4", None, 3, None)],
        "run_id string, status string, expected_companies long, logged_companies long")
    assert rows(runs.run_completeness(manifests)) == [
        ("r1", "completed", True, 0), ("r2", "completed", False, 1), ("r3", "running", False, 0), ("r4", None, False, None)]


def test_health_counts_days_on_which_every_fetch_failed(spark):
    # Days 2 and 3 fail, day 4 fails once and works once, day 6 fails, day 5 has no run.
    log = run_log(spark, [log_row(f"r{d}{i}", "acme", at(d, 6 + i), status) for d, i, status in [
        (1, 0, "ok"), (2, 0, "failed"), (2, 1, "failed"), (3, 0, "failed"), (4, 0, "failed"), (4, 1, "ok_empty"), (6, 0, "failed")]])
    assert rows(runs.board_fetch_health(log)) == [("acme", 7, 1, 1, 5, day(1), day(4), 2, True)]


def test_latency_by_outcome(spark):
    log = spark.createDataFrame([
        ("r", at(1), f"2024-01-01T06:00:{s:02d}+00:00", "acme", status, None, None)
        for s, status in [(1, "ok"), (2, "ok_empty"), (5, "ok"), (9, "failed"), (30, "paused")]], RUN_LOG_SCHEMA)
    found = rows(runs.fetch_latency_percentiles(log).selectExpr("slug", "status_class", "n", "p50", "round(p95, 6)", "max_seconds"))
    assert found == [("acme", "failed", 1, 9.0, 9.0, 9.0), ("acme", "success", 3, 2.0, 4.7, 5.0)]


def test_replies_and_log_rows_that_disagree(spark):
    stored = snapshots(spark, [
        snapshot("r1", "fine", at(1), [job(1)], "2024-01-01"), snapshot("r1", "unlogged", at(1), [], "2024-01-01"),
        snapshot("r1", "fewer", at(1), [job(2)], "2024-01-01"), snapshot("r1", "twice", at(1), [], "2024-01-01"), snapshot("r1", "twice", at(1), [], "2024-01-01")])
    log = run_log(spark, [
        log_row("r1", "fine", at(1), "ok", 1), log_row("r1", "fewer", at(1), "ok", 2), log_row("r1", "twice", at(1), "ok_empty", 0),
        log_row("r1", "lost", at(1), "ok", 1), log_row("r1", "down", at(1), "failed"), log_row("r1", "down", at(1), "failed")])
    assert rows(runs.snapshot_log_reconciliation(stored, log)) == [
        ("r1", "down", "repeated_log"), ("r1", "fewer", "count_mismatch"), ("r1", "lost", "log_without_snapshot"),
        ("r1", "twice", "repeated_snapshot"), ("r1", "unlogged", "snapshot_without_log")]


def test_closures_with_the_fetch_that_proves_them(spark):
    log = stage_run_log(run_log(spark, [
        log_row("r1", "acme", at(1), "ok", 1), log_row("r1b", "acme", at(1, 20), "ok", 0), log_row("r2", "acme", at(2), "failed"),
        log_row("r3b", "acme", at(3, 9), "ok", 1), log_row("r3", "acme", at(3), "ok_empty", 0), log_row("r4", "acme", at(4), "ok", 1)]))
    spans = spark.createDataFrame([(1, "acme", day(1), day(1), True), (2, "acme", day(4), day(4), False)],
                                  "job_id long, company_slug string, first_seen date, last_seen date, is_closed boolean")
    assert rows(closure_evidence(spans, log)) == [(1, "acme", day(1), "r3", "ok_empty", day(3), 2)]
