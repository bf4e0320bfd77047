"""Demand reports worked out by hand on a few made-up postings."""

from __future__ import annotations

import datetime as dt

import pytest

from jobtrail.operators import demand


def day(n: int) -> dt.date:
    return dt.date(2024, 1, n)  # 1 January 2024 is a Monday


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


@pytest.fixture(scope="module")
def mart(spark):
    return spark.createDataFrame([
        (1, "acme", True, ["Prague", "", "Prague"], ["Eng", None], "full_time", "en", 3, day(1), day(3), dt.datetime(2023, 12, 31, 23)),
        (2, "acme", True, ["Prague", "Brno"], ["Eng", "Eng"], "Full-time ", "en", 5, day(4), day(8), dt.datetime(2024, 1, 2)),
        (3, "acme", False, None, None, None, None, 5, day(8), day(12), dt.datetime(2024, 1, 8, 12)),
        (4, "zoo", False, ["Brno"], [], "full_time", None, 20, day(1), day(20), None)],
        "job_id long, company_slug string, is_closed boolean, location array<string>, departments array<string>, employment string, "
        "language string, days_observed int, first_seen date, last_seen date, first_published timestamp")


def test_places_and_departments_count_a_posting_once(mart):
    assert rows(demand.location_demand(mart)) == [("Brno", 2, 1, 2), ("Prague", 2, 0, 1)]
    assert rows(demand.department_demand(mart)) == [("Eng", 2, 0, 1)]
    assert rows(demand.multi_location_postings(mart)) == [(1, "acme", 3, 1, True), (2, "acme", 2, 2, False)]


def test_employment_types_with_their_spellings(mart):
    assert rows(demand.employment_type_mix(mart)) == [("full_time", 3, 1, 2), (None, 1, 1, 0)]
    assert rows(demand.employment_language_mix(mart)) == [
        ("Full-time ", "en", 1, 0), ("full_time", "en", 1, 0), ("full_time", None, 1, 1), (None, None, 1, 1)]


def test_lifetimes_and_survival(mart):
    assert rows(demand.posting_lifetime_stats(mart)) == [("acme", 3, 2, 4.0, 4.0), ("zoo", 1, 0, None, None)]
    # All four reach day 3, where one closes; three reach day 5, where one more does.
    assert [(t, n, e, pytest.approx(s)) for t, n, e, s in rows(demand.survival_curve(mart))] == [(3, 4, 1, 0.75), (5, 3, 1, 0.5)]


def test_lag_counts_postings_published_within_the_span(spark, mart):
    # Posting 1 was published before the first observed date.
    seen = spark.createDataFrame([(day(1),), (day(20),)], "dt date")
    assert rows(demand.first_published_lag(mart, seen)) == [("acme", 2, 0, 2, 1.0)]


def test_weeks_that_a_span_touches(mart):
    assert rows(demand.weekly_board_churn(mart.where("company_slug = 'acme'"))) == [
        ("acme", day(1), 2, 2, 1, 1), ("acme", day(8), 2, 1, 1, 0)]


def test_internal_jobs_with_several_postings(spark):
    seen = spark.createDataFrame(
        [(7, 2, "acme", day(3)), (7, 1, "zoo", day(1)), (7, 2, "acme", day(5)), (8, 3, "acme", day(1)), (None, 4, "acme", day(1)), (None, 5, "acme", day(1))],
        "internal_job_id long, job_id long, company_slug string, dt date")
    assert [tuple(r) for r in demand.internal_job_groups(seen).collect()] == [(7, [1, 2], 2, day(1), day(5))]


def test_skills_need_word_boundaries_and_any_case(spark):
    # Made-up bodies; the last has letters that only fold to ASCII ones.
    bodies = {1: "<p>sql, JavaScript</p>", 2: "PySpark and power bi; SQL2", 3: None, 4: "AİRFLOW ſql"}
    seen = spark.createDataFrame([(k, day(2), v) for k, v in bodies.items()] + [(1, day(3), "Java"), (1, day(8), "dbt")], "job_id long, dt date, content string")
    assert rows(demand.skill_demand_by_week(seen)) == [
        (day(1), "Airflow", 1, 4, 0.25), (day(1), "Java", 1, 4, 0.25), (day(1), "Power BI", 1, 4, 0.25), (day(1), "SQL", 2, 4, 0.5),
        (day(8), "dbt", 1, 1, 1.0)]


def test_data_roles_by_title(spark):
    titles = [(1, day(1), "Senior DATA Engineer"), (1, day(2), "Engineer"), (2, day(2), "Database Admin"), (3, day(3), None), (4, day(9), "Head of BI")]
    seen = spark.createDataFrame(titles, "job_id long, dt date, title string")
    assert rows(demand.data_role_share_by_week(seen)) == [(day(1), 3, 1, 1 / 3), (day(8), 1, 1, 1.0)]
