"""Small archives built row by row for tests.  All names, boards and bodies
here are made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SNAPSHOT_SCHEMA = (
    "run_id string, company string, extracted_at string, "
    "data struct<jobs: array<struct<id: bigint, internal_job_id: bigint, title: string, "
    "content: string, absolute_url: string, company_name: string, employment: string, "
    "language: string, requisition_id: string, updated_at: string, first_published: string, "
    "location: struct<name: string>, departments: array<struct<id: bigint, name: string>>, "
    "offices: array<struct<id: bigint, name: string, location: string>>>>, "
    "meta: struct<total: bigint>>, dt date"
)

RUN_LOG_SCHEMA = (
    "run_id string, extracted_at string, logged_at string, slug string, status string, "
    "job_count bigint, error string"
)


def job(job_id: int, title: str = "Engineer", content: str | None = "<p>Work</p>",
        location: str | None = "Prague", url: str | None = None, departments=("Eng",),
        offices=("HQ",), internal_job_id: int | None = None, company_name: str = "Acme",
        updated_at: str = "2024-01-01T00:00:00+00:00") -> dict:
    return {
        "id": job_id, "internal_job_id": internal_job_id, "title": title, "content": content,
        "absolute_url": url or f"https://example.com/jobs/{job_id}", "company_name": company_name,
        "employment": "full_time", "language": "en", "requisition_id": None,
        "updated_at": updated_at, "first_published": "2024-01-01T00:00:00+00:00",
        "location": None if location is None else {"name": location},
        "departments": None if departments is None else [{"id": 1, "name": d} for d in departments],
        "offices": None if offices is None else [{"id": 1, "name": o, "location": None} for o in offices],
    }


def snapshot(run_id: str, company: str, at: str, jobs: list | None, dt: str) -> tuple:
    import datetime as _dt

    data = {"jobs": jobs, "meta": None if jobs is None else {"total": len(jobs)}}
    return (run_id, company, at, data, _dt.date.fromisoformat(dt))


def snapshots(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, SNAPSHOT_SCHEMA)


def log_row(run_id: str, slug: str, at: str, status: str, job_count: int | None = None) -> tuple:
    return (run_id, at, at, slug, status, job_count, None if status != "failed" else "HTTP 503")


def run_log(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RUN_LOG_SCHEMA)
