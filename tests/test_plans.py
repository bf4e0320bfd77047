"""Plan checks: pruning and pushdown reach the scan, and no Python runs in
the warehouse models."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from jobtrail.plans import models
from jobtrail.sources import tables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lifecycle_reads_only_the_job_id_of_nested_jobs(spark, medium_dir):
    obs = models.stg_job_snapshots(tables.board_snapshots(spark, medium_dir))
    life = models.int_job_lifecycle(obs, models.stg_run_log(tables.run_log(spark, medium_dir)))
    text = plan_text(life)
    assert "jobs:array<struct<id:bigint>>" in text
    assert "content" not in text.split("ReadSchema")[1].split("\n")[0]


def test_date_filter_reaches_the_scan(spark, medium_dir):
    snaps = tables.board_snapshots(spark, medium_dir).where(F.col("dt") >= F.lit("2024-10-01"))
    assert "PushedFilters: [IsNotNull(dt), GreaterThanOrEqual(dt," in plan_text(
        models.stg_job_snapshots(snaps))


def test_models_run_no_python(spark, medium_dir):
    snaps = tables.board_snapshots(spark, medium_dir)
    log = models.stg_run_log(tables.run_log(spark, medium_dir))
    obs = models.stg_job_snapshots(snaps)
    text = models.int_job_content(models.stg_job_content(snaps))
    for df in (obs, text, models.int_job_lifecycle(obs, log),
               models.marts_job_postings(obs, log, text)):
        plan = plan_text(df)
        assert not any(node in plan for node in PYTHON_NODES)
