"""Search, vocabulary, skill pairs and boilerplate on hand-worked postings."""

from __future__ import annotations

import math
from collections import Counter

from jobtrail.operators.data_roles import skill_pairs, vocabulary_by_month
from jobtrail.operators.duplicates import board_boilerplate
from jobtrail.operators.search import SearchIndex
from jobtrail.plans import models
from tests.builders import job, snapshot, snapshots

# Made-up postings; the last one has no text at all.
POSTINGS = {
    1: ("Data Engineer", "&lt;p class=dbt&gt;We love dbt, dbt and SQL.&lt;/p&gt;"),
    2: ("Cook", "&amp;lt;b&amp;gt;Soup&amp;lt;/b&amp;gt; and salad"),
    3: ("Analyst (dbt)", None),
    4: ("DBT", "dbt"),
    5: (None, None),
}
WORDS = {1: "data engineer we love dbt dbt and sql", 2: "cook soup and salad", 3: "analyst dbt", 4: "dbt dbt", 5: ""}


def plain_search(query: str) -> list[tuple[int, float]]:
    words = {k: Counter(v.split()) for k, v in WORDS.items()}
    mean = sum(sum(w.values()) for w in words.values()) / len(words)
    scores = {}
    for word in set(query.lower().split()):
        n = sum(word in w for w in words.values())
        for k, w in words.items():
            if f := w[word]:
                relative = sum(w.values()) / mean
                scores[k] = scores.get(k, 0) + math.log(1 + (len(words) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * relative))
    return sorted(((k, round(s, 6)) for k, s in scores.items()), key=lambda x: (-x[1], x[0]))


def test_searches_share_one_index(spark, tmp_path):
    rows = [(k, "acme", *v) for k, v in POSTINGS.items()]
    SearchIndex(spark, str(tmp_path / "index")).build(spark.createDataFrame(rows, "job_id bigint, company_slug string, title string, content string"))
    index = SearchIndex(spark, str(tmp_path / "index"))
    for query in ("dbt SQL", "and", "dbt dbt", "soup cook love"):
        found = index.search(query).orderBy("rank").collect()
        assert [(r["job_id"], r["score"]) for r in found] == plain_search(query)
        assert [r["rank"] for r in found] == list(range(1, len(found) + 1))
    assert [r["title"] for r in index.search("dbt", k=1).collect()] == ["DBT"]
    assert index.search("unheard of").count() == 0 and index.search(" - ").count() == 0


def test_index_of_nothing(spark, tmp_path):
    none = spark.createDataFrame([], "job_id bigint, company_slug string, title string, content string")
    assert SearchIndex(spark, str(tmp_path / "none")).build(none).search("dbt").count() == 0


def archive(spark):
    """Made-up history: posting 1 turns from cook to data role in October."""
    return snapshots(spark, [
        snapshot("r1", "acme", "2024-09-30T05:00:00+00:00", [job(1, "Cook", "Salt, SQL"), job(2, "Data lead", "dbt &amp; Power\nBI")], "2024-09-30"),
        snapshot("r2", "acme", "2024-10-01T05:00:00+00:00", [job(1, "Data cook", "Python salt"), job(2, "Data lead", None)], "2024-10-01"),
        snapshot("r3", "acme", "2024-10-02T05:00:00+00:00", [job(1, "Cook", "salt dbt"), job(3, "Chef", "pepper salt")], "2024-10-02"),
    ])


def test_vocabulary_by_month(spark):
    snaps = archive(spark)
    rows = vocabulary_by_month(models.stg_job_snapshots(snaps), models.stg_job_content(snaps)).collect()
    found = {(r["month"].month, r["word"]): tuple(r)[2:] for r in rows}
    assert found == {
        (9, "salt"): (0, 1, 0.0, 1.0), (9, "sql"): (0, 1, 0.0, 1.0), (9, "dbt"): (1, 0, 1.0, 0.0), (9, "power"): (1, 0, 1.0, 0.0), (9, "bi"): (1, 0, 1.0, 0.0),
        (10, "python"): (1, 0, 0.5, 0.0), (10, "salt"): (1, 1, 0.5, 1.0), (10, "dbt"): (1, 0, 0.5, 0.0), (10, "pepper"): (0, 1, 0.0, 1.0),
    }


def test_skill_pairs(spark):
    # "Power\nBI" is no mention of Power BI; the chef is no data role.
    jobs = archive(spark).selectExpr("inline(data.jobs)").selectExpr("id AS job_id", "title", "content")
    more = spark.createDataFrame([(9, "BI", "SQL dbt"), (9, None, "java"), (None, "data", "SQL dbt")], "job_id bigint, title string, content string")
    found = {(r["skill_a"], r["skill_b"]): tuple(r)[2:] for r in skill_pairs(jobs.unionByName(more)).collect()}
    assert found == {
        ("Python", "SQL"): (1, 1, 2, 1.5), ("Python", "dbt"): (1, 1, 3, 1.0), ("SQL", "dbt"): (2, 2, 3, 1.0),
        ("Java", "SQL"): (1, 1, 2, 1.5), ("Java", "dbt"): (1, 1, 3, 1.0),
    }


def test_board_boilerplate(spark):
    # Made-up board: a portrait in two of three bodies, under other tags and line
    # breaks; a repeat inside one body and a posting without a body don't count.
    bodies = ["<p>We  use\nSpark</p><p>Cook</p>", "&lt;div&gt;We use&amp;nbsp;Spark&lt;/div&gt;Chef<br>Chef", "we use spark<br>Cook's", None]
    rows = [snapshot("r1", "acme", "2024-09-30T05:00:00+00:00", [job(i, content=b) for i, b in enumerate(bodies)], "2024-09-30"),
            snapshot("r0", "acme", "2024-09-29T05:00:00+00:00", [job(2, content="Cook")], "2024-09-29"),
            snapshot("r1", "solo", "2024-09-30T05:00:00+00:00", [job(9, content="Alone")], "2024-09-30")]
    snaps = snapshots(spark, rows + rows[:1])
    found = board_boilerplate(models.latest_attributes(models.stg_job_snapshots(snaps)), models.stg_job_content(snaps))
    assert [tuple(r) for r in found.collect()] == [("acme", "We use Spark", 2, 3, 2 / 3)]
