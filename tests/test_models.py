"""Properties of the warehouse models beyond their reference SQL."""

from __future__ import annotations

from jobtrail.plans import warehouse_jobs as jobs


def test_mart_has_one_row_per_job(spark, medium_dir):
    df = jobs.marts_job_postings(spark, medium_dir)
    assert df.count() == df.select("job_id").distinct().count()


def test_lifecycle_agrees_with_mart(spark, medium_dir):
    life = jobs.int_job_lifecycle(spark, medium_dir)
    mart = jobs.marts_job_postings(spark, medium_dir).select(*life.columns)
    assert life.exceptAll(mart).count() == 0 and mart.exceptAll(life).count() == 0
