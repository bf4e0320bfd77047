"""Board fetching and one crawl run through a made-up transport (no network)."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobtrail.plans.crawl import run_crawl
from jobtrail.plans import models
from jobtrail.sources import raw_archive
from jobtrail.sources.fetch import fetch_boards, fetch_status

# Made-up replies: a board with postings, an empty board, a reply without a
# jobs key, a board that answers 404 and one whose request raises.
REPLIES = {
    "https://boards.test/acme": (200, json.dumps({"jobs": [
        {"id": 1, "title": "Engineer", "content": "&lt;p&gt;Hi&lt;/p&gt;",
         "absolute_url": "https://acme.test/1", "location": {"name": "Prague"},
         "departments": [{"id": 1, "name": "Eng"}], "offices": [], "extra": {"kept": True}}],
        "meta": {"total": 1}})),
    "https://boards.test/empty": (200, json.dumps({"jobs": [], "meta": {"total": 0}})),
    "https://boards.test/nokey": (200, json.dumps({"error": "moved"})),
    "https://boards.test/gone": (404, ""),
}


def fake_transport(url, timeout):
    if url not in REPLIES:
        raise TimeoutError("read timed out")
    return REPLIES[url]


def seeds(spark):
    rows = [("acme", True), ("empty", True), ("nokey", True), ("gone", True), ("slow", True),
            ("acme", True), ("unverified", False), ("nullflag", None)]
    return spark.createDataFrame(rows, "slug string, verified boolean")


def test_fetch_classifies_each_board(spark):
    fetched = fetch_status(fetch_boards(seeds(spark), "https://boards.test/{slug}", fake_transport))
    got = sorted((r["slug"], r["status"], r["job_count"]) for r in fetched.collect())
    assert got == [("acme", "ok", 1), ("acme", "ok", 1), ("empty", "ok_empty", 0),
                   ("gone", "failed", None), ("nokey", "ok_empty", 0), ("slow", "failed", None)]
    errors = {r["slug"]: r["error"] for r in fetched.collect()}
    assert errors["gone"] == "HTTP 404" and errors["slow"].startswith("TimeoutError")


def test_crawl_run_feeds_the_warehouse(spark):
    root = tempfile.mkdtemp(prefix="crawl-")
    summary = run_crawl(spark, seeds(spark), "https://boards.test/{slug}", root,
                        transport=fake_transport, run_id="run-1").first()
    assert (summary["expected_companies"], summary["logged_companies"],
            summary["failed_companies"], summary["run_failed"]) == (6, 6, 2, False)
    manifest = raw_archive.read_manifests(spark, root).first()
    assert manifest["status"] == "completed" and manifest["logged_companies"] == 6
    snaps = raw_archive.read_snapshots(spark, root)
    assert snaps.count() == 4
    obs = models.stg_job_snapshots(snaps)
    assert sorted(r["job_id"] for r in obs.collect()) == [1, 1]
    log = raw_archive.read_run_log(spark, root)
    assert log.where(F.col("status") == "failed").count() == 2
    raw_text = spark.read.text(f"{root}/extracted").where(F.col("value").contains('"extra"')).count()
    assert raw_text == 2


def test_broken_replies_fail_and_close_nothing(spark):
    # Made-up replies: an HTML page, a list, a text cut short and an indented object.
    bodies = {"page": "<html>Busy</html>", "list": "[]", "cut": '{"jobs": [{"id"', "tall": json.dumps({"jobs": [{"id": 7, "title": "é"}]}, indent=2)}
    boards = spark.createDataFrame([(b, True) for b in bodies], "slug string, verified boolean")
    root = tempfile.mkdtemp(prefix="crawl-")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Prague")
    try:
        run_crawl(spark, boards, "{slug}", root, transport=lambda url, timeout: (200, bodies[url]))
        log = {r["slug"]: r for r in raw_archive.read_run_log(spark, root).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert {k: r["status"] for k, r in log.items()} == {"page": "failed", "list": "failed", "cut": "failed", "tall": "ok"}
    late = datetime.now(timezone.utc) - datetime.fromisoformat(log["tall"]["logged_at"])
    assert 0 <= late.total_seconds() < 600
    assert [r["job_id"] for r in models.stg_job_snapshots(raw_archive.read_snapshots(spark, root)).collect()] == [7]


# Made-up replies that are JSON objects but don't fit the schema, and one that
# does although half an emoji is in its title.
ODD_REPLIES = {
    "half": '{"jobs": [{"id": 7, "title": "Chef \\ud83d"}]}',
    "text_id": '{"jobs": [{"id": "A-12"}]}',
    "no_list": '{"jobs": {"a": 1}}',
    "office": '{"jobs": [{"id": 7, "offices": "Prague"}]}',
    "huge_id": '{"jobs": [{"id": 123456789012345678901234567890}]}',
    "not_a_number": '{"jobs": [{"id": NaN}]}',
}


def test_odd_replies_of_old_archives_are_set_aside(spark, tmp_path):
    # Made-up lines as an earlier crawler may have stored them, the last one torn.
    folder = tmp_path / "extracted" / "dt=2024-09-02"
    folder.mkdir(parents=True)
    lines = ['{"run_id":"r","company":"%s","extracted_at":"2024-09-02T05:00:00+00:00","data":%s}' % (b, r) for b, r in ODD_REPLIES.items()]
    (folder / "part-0.txt").write_text("\n".join([*lines, lines[0][:70]]))
    root = str(tmp_path)
    assert {r["company"] for r in raw_archive.read_snapshots(spark, root).collect()} == {"half"}
    assert raw_archive.read_snapshots(spark, root).select("run_id").count() == 1
    aside = raw_archive.read_set_aside(spark, root)
    assert {r["company"] for r in aside.collect()} >= set(ODD_REPLIES) - {"half"} and aside.count() == len(ODD_REPLIES)
    raw_log = spark.createDataFrame([("r", "a", "b", s, "ok", 1, None) for s in ("half", "office")], raw_archive.RUN_LOG_SCHEMA)
    assert {r["slug"]: (r["status"], r["job_count"]) for r in raw_archive.trusted_log(raw_log, aside).collect()} == {"half": ("ok", 1), "office": ("failed", None)}
