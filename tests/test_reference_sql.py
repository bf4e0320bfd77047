"""Every job that has reference SQL returns the same rows as that SQL, on the
sample archive and on the archive of odd rows (NULLs, repeats, copies)."""

from __future__ import annotations

import importlib

import pytest

from jobtrail.plans import sql
from tests.compare import assert_same, duck

JOB_MODULES = [
    "jobtrail.plans.warehouse_jobs",
    "jobtrail.plans.crawl_jobs",
    "jobtrail.plans.report_jobs",
    "jobtrail.streaming.jobs",
]

def find_job(name: str):
    for module_name in JOB_MODULES:
        try:
            module = importlib.import_module(module_name)
        except ModuleNotFoundError:
            continue
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


# The day-by-day replay runs one build per date; its law is checked on a few
# dates in test_warehouse instead.
LONG_RUNNING = {"warehouse_daily_replay"}


@pytest.mark.parametrize("name", [n for n in sql.available() if n not in LONG_RUNNING])
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_job_matches_reference_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = find_job(name)(spark, folder)
    assert_same(df, duck(folder), sql.load(name))
