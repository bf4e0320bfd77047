"""Reports without reference SQL, checked against brute force in Python or
against the tolerance they promise."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import demand, duplicates
from jobtrail.plans import models, report_jobs
from jobtrail.sources import tables


def shingle_set(body: str) -> frozenset:
    words = [w for w in re.split(r"[ \t\n\f\r]+", body.lower()) if w]
    if len(words) < 5:
        return frozenset([" ".join(words)])
    return frozenset(" ".join(words[i:i + 5]) for i in range(len(words) - 4))


def test_near_duplicates_match_brute_force(spark, medium_dir):
    content = models.stg_job_content(tables.board_snapshots(spark, medium_dir))
    bodies = {r["content_hash"]: shingle_set(r["content"])
              for r in content.where(F.col("content").isNotNull()).collect()}
    exact = {}
    for a, b in itertools.combinations(sorted(bodies), 2):
        j = len(bodies[a] & bodies[b]) / len(bodies[a] | bodies[b])
        exact[(a, b)] = j
    got = {(r["hash_a"], r["hash_b"]): r["jaccard"]
           for r in report_jobs.near_duplicate_bodies(spark, medium_dir).collect()}
    must = {p for p, j in exact.items() if j >= 0.9}
    assert must <= set(got)
    for pair, j in got.items():
        assert pair[0] < pair[1]
        assert exact[pair] >= 0.7
        assert j == pytest.approx(exact[pair])


def test_near_duplicates_of_made_up_bodies(spark):
    # Made-up bodies: two near copies, one exact copy and one unrelated text.
    base = " ".join(f"word{i}" for i in range(60))
    rows = [("h1", base), ("h2", base + " extra"), ("h3", base), ("h4", "short body"),
            ("h5", None)]
    df = spark.createDataFrame(rows, "content_hash string, content string")
    got = {(r["hash_a"], r["hash_b"]) for r in duplicates.near_duplicate_pairs(df).collect()}
    assert got == {("h1", "h2"), ("h1", "h3"), ("h2", "h3")}


def test_shingles_of_a_long_body_take_time_by_its_length(spark):
    import time

    body = " ".join(f"word{i}" for i in range(20_000))
    df = spark.createDataFrame([(body,)], "content string").select(F.size(duplicates.shingles(F.col("content"))).alias("n"))
    start = time.monotonic()
    assert df.first()["n"] == 20_000 - 4
    assert time.monotonic() - start < 20  # splitting the body for every window takes minutes


def components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_identity_components_match_union_find(spark, medium_dir):
    obs = models.stg_job_snapshots(tables.board_snapshots(spark, medium_dir)).collect()
    jobs = tables.board_snapshots(spark, medium_dir).select(F.explode("data.jobs").alias("j")).select(
        "j.id", "j.internal_job_id", "j.absolute_url").collect()
    groups = defaultdict(set)
    nodes = set()
    for r in jobs:
        if r["id"] is None:
            continue
        nodes.add(r["id"])
        if r["internal_job_id"] is not None:
            groups[("i", r["internal_job_id"])].add(r["id"])
        if r["absolute_url"] is not None:
            groups[("u", r["absolute_url"])].add(r["id"])
    for r in obs:
        if r["job_id"] is not None:
            groups[("h", r["content_hash"])].add(r["job_id"])
    edges = [(min(g), n) for g in groups.values() for n in g]
    label = components(edges, nodes)
    sizes = defaultdict(int)
    for n in nodes:
        sizes[label[n]] += 1
    got = {r["job_id"]: (r["identity"], r["component_size"])
           for r in report_jobs.posting_identity_components(spark, medium_dir).collect()}
    assert got == {n: (label[n], sizes[label[n]]) for n in nodes}


def test_identity_chains_need_several_rounds(spark):
    from jobtrail.operators.graph import identity_components

    # Made-up ids linked in a long path through alternating keys.
    rows = []
    for i in range(1, 40):
        rows.append((i, i // 2, f"u{(i + 1) // 2}", None))
    rows.append((100, None, None, "x"))
    df = spark.createDataFrame(
        rows, "job_id long, internal_job_id long, absolute_url string, content_hash string")
    got = {r["job_id"]: r["identity"] for r in identity_components(df).collect()}
    assert got[100] == 100
    assert len({got[i] for i in range(1, 40)}) == 1 and got[39] == 1


def test_repost_chains_match_brute_force(spark, medium_dir):
    mart = models.int_job_lifecycle(
        models.stg_job_snapshots(tables.board_snapshots(spark, medium_dir)),
        models.stg_run_log(tables.run_log(spark, medium_dir)))
    full = report_jobs._mart(spark, medium_dir).collect()
    rows = {r["job_id"]: r for r in full}
    norm = {k: (r["title"] or "").strip().lower() if r["title"] is not None else None
            for k, r in rows.items()}
    prev_of = {}
    for b, rb in rows.items():
        fits = [a for a, ra in rows.items() if a != b and ra["is_closed"]
                and ra["company_slug"] == rb["company_slug"] and norm[a] is not None
                and norm[a] == norm[b]
                and 1 <= (rb["first_seen"] - ra["last_seen"]).days <= 14]
        if fits:
            prev_of[b] = max(fits, key=lambda a: (rows[a]["last_seen"], a))
    next_of = {}
    for b, a in prev_of.items():
        if a not in next_of or (rows[b]["first_seen"], b) < (rows[next_of[a]]["first_seen"], next_of[a]):
            next_of[a] = b
    expected = {}
    heads = set(next_of) - set(next_of.values())
    for h in heads:
        node, pos = h, 1
        while node is not None:
            expected[node] = (h, pos)
            node, pos = next_of.get(node), pos + 1
    got = {r["job_id"]: (r["chain_head"], r["position"])
           for r in report_jobs.repost_chains(spark, medium_dir).collect()}
    assert got == expected
    assert mart.count() == len(rows)


def test_repost_chain_of_made_up_postings(spark):
    from jobtrail.operators.graph import repost_chains
    import datetime as dt

    d = dt.date.fromisoformat
    rows = [
        (1, "acme", "Data Engineer ", d("2024-01-01"), d("2024-01-05"), True),
        (2, "acme", "data engineer", d("2024-01-10"), d("2024-01-20"), True),
        (3, "acme", "DATA ENGINEER", d("2024-01-25"), d("2024-01-30"), False),
        (4, "acme", "Data Engineer", d("2024-03-01"), d("2024-03-02"), False),
        (5, "other", "Data Engineer", d("2024-01-07"), d("2024-01-08"), False),
    ]
    mart = spark.createDataFrame(
        rows, "job_id long, company_slug string, title string, first_seen date, "
              "last_seen date, is_closed boolean")
    got = {r["job_id"]: (r["chain_head"], r["position"]) for r in repost_chains(mart).collect()}
    assert got == {1: (1, 1), 2: (1, 2), 3: (1, 3)}


def test_approx_distinct_within_tolerance(spark, medium_dir):
    approx = {r["week_start"]: r for r in
              report_jobs.approx_distinct_postings_by_week(spark, medium_dir).collect()}
    snaps = tables.board_snapshots(spark, medium_dir)
    obs = models.stg_job_snapshots(snaps)
    from jobtrail.functions import week_start
    exact_p = {r[0]: r[1] for r in obs.groupBy(week_start("dt")).agg(
        F.count_distinct("job_id")).collect()}
    exact_b = {r[0]: r[1] for r in snaps.groupBy(week_start("dt")).agg(
        F.count_distinct("company")).collect()}
    assert set(approx) == set(exact_p)
    for week, row in approx.items():
        for got, want in ((row["postings"], exact_p[week]), (row["boards"], exact_b[week])):
            assert abs(got - want) <= (2 if want < 40 else 0.05 * want)


def test_body_length_quantiles_within_rank_tolerance(spark, medium_dir):
    got = {r["company_slug"]: r for r in
           report_jobs.approx_body_length_quantiles(spark, medium_dir).collect()}
    snaps = tables.board_snapshots(spark, medium_dir)
    content = models.stg_job_content(snaps).where(F.col("content").isNotNull())
    lengths = {r["content_hash"]: len(r["content"]) for r in content.collect()}
    per_board = defaultdict(list)
    for r in models.stg_job_snapshots(snaps).select("company_slug", "content_hash").distinct().collect():
        if r["content_hash"] in lengths:
            per_board[r["company_slug"]].append(lengths[r["content_hash"]])
    assert set(got) == set(per_board)
    for board, values in per_board.items():
        values.sort()
        n = len(values)
        assert got[board]["versions"] == n
        tol = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[board][col]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= tol + 1


def test_salary_ranges_in_made_up_text(spark):
    # Made-up posting texts with salary ranges in several notations.
    rows = [(1, "acme", "Pay: €50,000 - €70,000 per year. Great team."),
            (2, "acme", "Salary 60k–80k EUR a year"),
            (3, "acme", "We pay USD 40 to 55 per hour"),
            (4, "acme", "Join 5 - 10 people, no currency here"),
            (5, "acme", None),
            (6, "acme", "Salary range: &euro;58,000–&euro;75,000 gross per year — plus equity")]
    mart = spark.createDataFrame(rows, "job_id long, company_slug string, content_text string")
    got = {r["job_id"]: (r["currency"], r["salary_min"], r["salary_max"], r["period"])
           for r in demand.salary_mentions(mart).collect()}
    assert got == {1: ("EUR", 50000.0, 70000.0, "year"), 2: ("EUR", 60000.0, 80000.0, "year"),
                   3: ("USD", 40.0, 55.0, "hour"), 6: ("EUR", 58000.0, 75000.0, "year")}


def test_stub_postings_are_short_bodies(spark, medium_dir):
    stubs = report_jobs.stub_postings(spark, medium_dir)
    assert stubs.where(F.col("content_word_count") > demand.STUB_MAX_WORDS).count() == 0


def test_separator_collisions_and_cross_url_copies(spark):
    from jobtrail.operators.staging import observations
    from tests.builders import job, snapshot, snapshots

    # Made-up postings: job 1 lists departments ["a,b"] on day 1 and ["a", "b"]
    # on day 2 (one hash, two name lists); job 2 has a NULL department list on
    # day 1 and an empty one on day 2; jobs 3 and 4 share a body under two URLs.
    rows = [
        snapshot("r1", "acme", "2024-01-01T06:00:00+00:00",
                 [job(1, content="one", departments=("a,b",)),
                  job(2, content="two", departments=None),
                  job(3, content="same body")], "2024-01-01"),
        snapshot("r2", "beta", "2024-01-02T06:00:00+00:00",
                 [job(1, content="one", departments=("a", "b")),
                  job(2, content="two", departments=()),
                  job(4, content=" same\tbody ")], "2024-01-02"),
    ]
    obs = observations(snapshots(spark, rows), body=True)
    collisions = {r["content_hash"]: (r["department_variants"], r["office_variants"])
                  for r in duplicates.hash_separator_collisions(obs).collect()}
    assert sorted(collisions.values()) == [(2, 1), (2, 1)]
    copies = duplicates.cross_board_duplicates(obs).collect()
    assert [(r["urls"], r["boards"], r["postings"]) for r in copies] == [(2, 2, 2)]


def test_stub_postings_of_made_up_bodies(spark):
    # Made-up mart rows: a bare link, a one-line pointer and a full body.
    rows = [(1, "acme", "Engineer", "Apply at https://jobs.example.com/1", False),
            (2, "acme", "Analyst", "See our careers page.", True),
            (3, "acme", "Designer", " ".join(["word"] * 80), False)]
    mart = spark.createDataFrame(
        rows, "job_id long, company_slug string, title string, content_text string, is_closed boolean")
    from jobtrail.functions import word_count

    mart = mart.withColumn("content_word_count", word_count("content_text"))
    got = {r["job_id"]: r["has_link"] for r in demand.stub_postings(mart).collect()}
    assert got == {1: True, 2: False}


@pytest.mark.parametrize("text,expected", [
    ("Pay: €50000 - €70000 a year", [("EUR", 50000, 70000)]),
    ("$120000-$150000", [("USD", 120000, 150000)]),
    ("80000 to 95000 USD", [("USD", 80000, 95000)]),
    ("£40k–£55k", [("GBP", 40000, 55000)]),
    ("CZK 60 000 - 80 000 per month", [("CZK", 60000, 80000)]),
    ("5 - 10 audits in 2020-2024", []),
    ("Between €50,000 and €70,000", [("EUR", 50000, 70000)]),
    ("€50,000 and 70 colleagues", []),
    ("Founded 2010 - 2020 EUR 5 million", []),
])
def test_salary_ranges(spark, text, expected):
    mart = spark.createDataFrame([(1, "a", text)], "job_id long, company_slug string, content_text string")
    found = demand.salary_mentions(mart).collect()
    assert [(r["currency"], r["salary_min"], r["salary_max"]) for r in found] == expected


def test_long_path_of_identities_is_one_component(spark):
    from jobtrail.operators.graph import connected_components
    # Ids rise from both ends of the path to its middle.
    path = [*range(0, 1200, 2), *range(1199, 0, -2)]
    edges = spark.createDataFrame(list(zip(path, path[1:])), "src long, dst long")
    nodes = spark.createDataFrame([(x,) for x in path], "node long")
    assert connected_components(nodes, edges).select("label").distinct().collect() == [(0,)]
