"""Empty replies by mistake and fields without a declared schema."""

from __future__ import annotations

from jobtrail.operators.replies import false_empty_replies, schema_drift
from tests.builders import SNAPSHOT_SCHEMA, job, snapshot, snapshots


def test_spells_of_false_empty_replies(spark):
    # Made-up boards, one reply a day: letters are postings, "-" an empty reply,
    # "0" one without a job list, "." a failed fetch.
    boards = {"back": "ab-0b", "edges": "-ab-", "gone": "ab-cd", "gap": "a.-.a", "twice": "a-a--a", "swap": "abc-cbz"}
    rows = []
    for board, days in boards.items():
        for day, told in enumerate(days, 1):
            if told != ".":
                jobs = None if told == "0" else [] if told == "-" else [job(ord(told)), job(ord(told)), job(1000) | {"id": None}]
                rows.append(snapshot(f"r{day}", board, f"2024-09-{day:02}T05:00:00+00:00", jobs, "2024-09-01"))
    found = false_empty_replies(snapshots(spark, rows + rows[2:4])).collect()
    assert sorted((r["company"], r["first_run_id"], r["first_at"].day, r["last_at"].day, r["replies"], r["postings_before"], r["postings_back"]) for r in found) == [
        ("back", "r3", 3, 4, 2, 1, 1), ("gap", "r3", 3, 3, 1, 1, 1), ("swap", "r4", 4, 4, 1, 1, 1), ("twice", "r2", 2, 2, 1, 1, 1), ("twice", "r4", 4, 5, 2, 1, 1)]


def test_every_path_and_type_is_found(spark):
    # Made-up replies; all but two are no JSON object.
    bodies = [
        '{"jobs": [{"id": 1, "tags": [[1, "a"], []]}, {"id": "x", "Id": 2.5}], "meta": {}}', ' {"jobs": null,\n "ok": true, "a.b": {"c": NaN}} ', '{"jobs": null, "ok": true}',
        "[]", "<html>", '{"jobs": [', "", None, "[" * 100000,
    ]
    rows = [(f"b{i}", 200, b) for i, b in enumerate(bodies)] + [("down", 500, '{"error": 1}')]
    declared = spark.createDataFrame([], SNAPSHOT_SCHEMA).schema["data"].dataType
    found = schema_drift(spark.createDataFrame(rows, "slug string, status bigint, body string"), declared).collect()
    assert {(r["path"], r["json_type"]): (r["boards"], r["occurrences"], r["declared"]) for r in found} == {
        ("jobs", "array"): (1, 1, True), ("jobs", "null"): (1, 1, True), ("jobs[]", "object"): (1, 2, True),
        ("jobs[].id", "number"): (1, 1, True), ("jobs[].id", "string"): (1, 1, True), ("jobs[].Id", "number"): (1, 1, False),
        ("jobs[].tags", "array"): (1, 1, False), ("jobs[].tags[]", "array"): (1, 2, False),
        ("jobs[].tags[][]", "number"): (1, 1, False), ("jobs[].tags[][]", "string"): (1, 1, False),
        ("meta", "object"): (1, 1, True), ("ok", "boolean"): (1, 1, False),
    }
