"""The command line writes reports and builds the warehouse."""

from __future__ import annotations

import json
import os
import tempfile
from datetime import datetime, timezone

from jobtrail.__main__ import main
from jobtrail.plans.crawl import run_crawl


def test_report_and_build(spark, small_dir):
    out = tempfile.mkdtemp(prefix="cli-")
    assert main(["report", "location_demand", "--archive", small_dir,
                 "--out", os.path.join(out, "places")]) == 0
    assert spark.read.parquet(os.path.join(out, "places")).count() > 0
    assert main(["build", "--archive", small_dir, "--warehouse", os.path.join(out, "wh")]) == 0
    report = spark.read.parquet(os.path.join(out, "wh", "data_quality_report"))
    assert report.count() == 22


def test_crawl_copy_and_build_from_one_archive(spark):
    # Made-up board: one posting on the first day, none on the second.
    days = {1: [{"id": 7, "title": "Engineer", "content": "Hi", "location": {"name": "Prague"}}], 2: []}
    raw, copy, out = (tempfile.mkdtemp(prefix="cli-") for _ in range(3))
    seeds = spark.createDataFrame([("acme", True)], "slug string, verified boolean")
    for day, jobs in days.items():
        run_crawl(spark, seeds, "made-up:{slug}", raw, started_at=datetime(2024, 1, day, 7, tzinfo=timezone.utc),
                  transport=lambda url, timeout, jobs=jobs: (200, json.dumps({"jobs": jobs})))
    assert main(["sync", "--archive", raw, "--remote", copy, "--results", os.path.join(out, "copies")]) == 0
    assert main(["build", "--json", "--archive", copy, "--warehouse", os.path.join(out, "wh")]) == 0
    posting = spark.read.parquet(os.path.join(out, "wh", "marts_job_postings")).collect()
    assert [(r["job_id"], r["is_closed"]) for r in posting] == [(7, True)]


def test_crawl_reports_failed_boards(spark):
    folder = tempfile.mkdtemp(prefix="cli-")
    with open(os.path.join(folder, "seeds.json"), "w") as fh:
        fh.write('{"companies": [{"slug": "acme", "verified": true}]}')
    # No such scheme exists, so the fetch fails without a network.
    assert main(["crawl", "--seeds", os.path.join(folder, "seeds.json"), "--url", "made-up:{slug}",
                 "--archive", os.path.join(folder, "raw")]) == 1
