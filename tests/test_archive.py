"""Raw archive round trips and the upload sync over real files."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from jobtrail.plans import crawl_jobs
from jobtrail.sources import raw_archive, sync, tables
from tests.compare import spark_rows

# Our own archive layout: Spark-named files, one folder per kind.
OWN_CANDIDATES = "^(extracted/.*\\.gz|runs/log/.*\\.json|runs/manifests/.*\\.json)$"
OWN_MUTABLE = "^runs/manifests/"


def write_small_archive(spark, folder) -> str:
    root = tempfile.mkdtemp(prefix="archive-")
    raw_archive.write_archive(tables.board_snapshots(spark, folder), tables.run_log(spark, folder),
                              tables.run_manifests(spark, folder), root)
    return root


def test_archive_round_trip(spark, small_dir):
    root = write_small_archive(spark, small_dir)
    snaps = tables.board_snapshots(spark, small_dir)
    back = raw_archive.read_snapshots(spark, root)
    assert spark_rows(back.select("run_id", "company", "dt")) == \
        spark_rows(snaps.dropDuplicates().select("run_id", "company", "dt"))
    jobs_in = snaps.dropDuplicates().select(F.explode("data.jobs.id")).count()
    assert back.select(F.explode("data.jobs.id")).count() == jobs_in
    log = raw_archive.read_run_log(spark, root)
    assert spark_rows(log) == spark_rows(tables.run_log(spark, small_dir))
    manifests = raw_archive.read_manifests(spark, root)
    assert spark_rows(manifests) == spark_rows(tables.run_manifests(spark, small_dir))


def test_manifest_is_replaced_not_appended(spark, small_dir):
    root = write_small_archive(spark, small_dir)
    manifests = tables.run_manifests(spark, small_dir)
    one = manifests.limit(1).withColumn("status", F.lit("completed"))
    raw_archive.write_manifests(one, root)
    back = raw_archive.read_manifests(spark, root)
    assert back.count() == manifests.count()
    run_id = one.first()["run_id"]
    assert back.where(F.col("run_id") == run_id).first()["status"] == "completed"


def test_manifests_of_many_runs_share_files(spark, tmp_path):
    # Made-up manifests; the second run's is in a folder of its own, as archives had them.
    fields = "run_id string, extracted_at string, expected_companies bigint, status string"
    rest = {c: F.lit(None).cast("string") for c in ("completed_at", "logged_companies", "failed_companies")}
    runs = spark.range(300).select(F.format_string("run %d", "id").alias("run_id"), F.lit("2024-01-01").alias("extracted_at"),
                                   F.lit(1).alias("expected_companies"), F.lit("running").alias("status")).withColumns(rest)
    raw_archive.write_manifests(runs.coalesce(2), str(tmp_path))
    folder = tmp_path / "runs" / "manifests"
    assert len(list(folder.rglob("*.json"))) <= raw_archive.MANIFEST_PARTS
    old = spark.createDataFrame([("run 1", "2024-01-01", 1, "old"), ("a+b: 100%", "2024-01-01", 1, "old")], fields)
    old.write.partitionBy("run_id").json(str(tmp_path / "before"))
    for part in (tmp_path / "before").glob("run_id=*"):
        (folder / part.name).mkdir()
        for file in part.glob("*.json"):
            (folder / part.name / file.name).write_bytes(file.read_bytes())
    states = {r["run_id"]: r["status"] for r in raw_archive.read_manifests(spark, str(tmp_path)).collect()}
    assert states == {f"run {i}": "running" for i in range(300)} | {"a+b: 100%": "old"}


def test_sync_copies_then_skips(spark, small_dir):
    local = write_small_archive(spark, small_dir)
    remote = tempfile.mkdtemp(prefix="remote-")
    results = tempfile.mkdtemp(prefix="results-")
    first = sync.sync_archive(spark, local, remote, f"{results}/1", pattern=OWN_CANDIDATES,
                              mutable=OWN_MUTABLE).first()
    assert first["to_upload"] > 0 and first["failed"] == 0
    assert spark_rows(raw_archive.list_files(spark, remote)) == spark_rows(
        raw_archive.list_files(spark, local).where(F.col("path").rlike(OWN_CANDIDATES)))
    second = sync.sync_archive(spark, local, remote, f"{results}/2", pattern=OWN_CANDIDATES,
                               mutable=OWN_MUTABLE).first()
    assert second["to_upload"] == 0 and second["to_skip"] == first["to_upload"]


def test_sync_takes_the_archives_own_files_by_default(spark, small_dir):
    local, remote, results = write_small_archive(spark, small_dir), tempfile.mkdtemp(), tempfile.mkdtemp()
    done = sync.sync_archive(spark, local, remote, f"{results}/1").first()
    assert done["to_upload"] == raw_archive.list_files(spark, local).count() and done["not_candidates"] == 0
    assert sync.sync_archive(spark, local, remote, f"{results}/2").first()["to_upload"] == 0


def test_upload_sync_copies_between_listed_roots(spark):
    # Made-up listings and files: one snapshot is missing remotely, and the
    # manifest differs there.
    folder, local, remote = (tempfile.mkdtemp() for _ in range(3))
    for root, texts in ((local, {"runs/a.meta.json": "new", "extracted/a.json.gz": "x"}), (remote, {"runs/a.meta.json": "old"})):
        for path, text in texts.items():
            os.makedirs(os.path.dirname(os.path.join(root, path)), exist_ok=True)
            with open(os.path.join(root, path), "w") as fh:
                fh.write(text)
    raw_archive.list_files(spark, local).write.parquet(tables.table_path(folder, "local_files"))
    raw_archive.list_files(spark, remote).write.parquet(tables.table_path(folder, "remote_objects"))
    plan = crawl_jobs.archive_upload_sync(spark, folder, local, remote)
    assert {(r["path"], r["action"]) for r in plan.collect()} == {("runs/a.meta.json", "upload"), ("extracted/a.json.gz", "upload")}
    assert spark_rows(raw_archive.list_files(spark, remote)) == spark_rows(raw_archive.list_files(spark, local))


def test_sync_fails_when_a_copy_fails(spark, small_dir):
    local = write_small_archive(spark, small_dir)
    remote = tempfile.mkdtemp(prefix="remote-")

    def broken(source_root, target_root, path):
        raise OSError("made-up copy failure")

    with pytest.raises(sync.SyncFailed):
        sync.sync_archive(spark, local, remote, tempfile.mkdtemp(prefix="results-") + "/r",
                          pattern=OWN_CANDIDATES, mutable=OWN_MUTABLE, copier=broken)


def test_seed_document_reads_flags(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="seeds-"), "companies.json")
    # Made-up seed list: a true flag, a string flag and a missing flag.
    with open(path, "w") as fh:
        fh.write('{"companies": [{"slug": "acme", "verified": true},\n'
                 '  {"slug": "beta", "verified": "true"}, {"slug": "gamma"}]}')
    seeds = raw_archive.read_seed_list(spark, path)
    from jobtrail.operators.runs import verified_seeds
    assert [r["slug"] for r in verified_seeds(seeds).collect()] == ["acme"]


def test_scans_of_one_file_per_board_layout(spark):
    import gzip
    import json

    root = tempfile.mkdtemp(prefix="layout-")
    day = os.path.join(root, "extracted", "dt=2024-01-02")
    os.makedirs(day)
    os.makedirs(os.path.join(root, "runs"))
    # Made-up archive: two boards of one run, one of them without the
    # employment field, plus a leftover temporary file from an aborted write.
    full = {"run_id": "r1", "company": "acme", "extracted_at": "2024-01-02T06:00:00+00:00",
            "data": {"jobs": [{"id": 1, "title": "A", "employment": "full_time"}]}}
    partial = {"run_id": "r1", "company": "beta", "extracted_at": "2024-01-02T06:00:01+00:00",
               "data": {"jobs": [{"id": 2, "title": "B"}]}}
    for name, doc in (("acme__r1.json.gz", full), ("beta__r1.json.gz", partial),
                      ("gamma__r1.json.gz.tmp", full)):
        with gzip.open(os.path.join(day, name), "wt") as fh:
            fh.write(json.dumps(doc) + "\n")
    with open(os.path.join(root, "runs", "r1.jsonl"), "w") as fh:
        for slug in ("acme", "beta"):
            fh.write(json.dumps({"run_id": "r1", "extracted_at": "2024-01-02T06:00:00+00:00",
                                 "logged_at": "2024-01-02T06:00:02+00:00", "slug": slug,
                                 "status": "ok", "job_count": 1, "error": None}) + "\n")
    with open(os.path.join(root, "runs", "r1.meta.json"), "w") as fh:
        json.dump({"run_id": "r1", "extracted_at": "2024-01-02T06:00:00+00:00",
                   "expected_companies": 2, "status": "completed",
                   "completed_at": "2024-01-02T06:00:03+00:00", "logged_companies": 2,
                   "failed_companies": 0}, fh, indent=2)
    snaps = raw_archive.read_snapshots(spark, root, glob="*.json.gz")
    rows = {r["company"]: r for r in snaps.select(
        "company", "dt", F.col("data.jobs")[0]["employment"].alias("employment")).collect()}
    assert set(rows) == {"acme", "beta"}
    assert str(rows["acme"]["dt"]) == "2024-01-02" and rows["beta"]["employment"] is None
    log = raw_archive.read_run_log(spark, root, path="runs", glob="*.jsonl")
    assert log.count() == 2
    manifest = raw_archive.read_manifests(spark, root, path="runs", glob="*.meta.json",
                                          multi_line=True).first()
    assert manifest["status"] == "completed" and manifest["logged_companies"] == 2


def test_copy_follows_changed_manifests(spark, small_dir, tmp_path):
    local, remote, results = write_small_archive(spark, small_dir), str(tmp_path / "copy"), str(tmp_path / "results")
    first = sync.sync_archive(spark, local, remote, f"{results}/1").first()
    # Made-up progress: one run is over, and another exists only in the copy.
    runs = raw_archive.read_manifests(spark, local)
    run_id = runs.first()["run_id"]
    over = runs.where(F.col("run_id") == run_id).withColumn("status", F.lit("over"))
    done = spark.createDataFrame(over.collect(), over.schema)
    raw_archive.write_manifests(done, local)
    raw_archive.write_manifests(done.withColumn("run_id", F.lit("old run")), remote)
    second = sync.sync_archive(spark, local, remote, f"{results}/2").first()
    assert (second["to_upload"], second["to_skip"]) == (1, first["to_upload"] - 1)
    assert sync.sync_archive(spark, local, remote, f"{results}/3").first()["to_upload"] == 0
    states = {r["run_id"]: r["status"] for r in raw_archive.read_manifests(spark, remote).collect()}
    assert states == {r["run_id"]: r["status"] for r in raw_archive.read_manifests(spark, local).collect()} | {"old run": "over"}
    assert raw_archive.read_manifests(spark, remote).count() == len(states)
    assert not [f for _, _, files in os.walk(remote) for f in files if "partial" in f]


def test_listing_has_empty_files(spark, tmp_path):
    (tmp_path / "dt=2024-01-01").mkdir()
    (tmp_path / "dt=2024-01-01" / "a b+c.json").write_text("")
    (tmp_path / "full.json").write_text("{}")
    found = {r["path"]: (r["md5"], r["bytes"]) for r in raw_archive.list_files(spark, str(tmp_path)).collect()}
    assert found == {
        "dt=2024-01-01/a b+c.json": ("1B2M2Y8AsgTpgAmY7PhCfg==", 0), "full.json": ("mZFLkyvTelC5g8XnyQrpOw==", 2)}
