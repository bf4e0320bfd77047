"""Properties of the column functions over generated text, each checked
against a plain-Python statement of the same rule in one Spark job."""

from __future__ import annotations

import hashlib
import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from jobtrail.functions import content_hash, split_locations, word_count
from jobtrail.functions.text import TRIM_CHARS

PIECES = st.sampled_from(["Berlin", "Prague", "New York", "Zürich", "", " ", "  ", "\t", "\n",
                          "|", ";", ",", " ", "　", "\x0b", "São Paulo"])
TEXTS = st.lists(st.lists(PIECES, max_size=8).map("".join), min_size=1, max_size=40)


def python_split(text):
    if text is None:
        return None
    unified = re.sub(r"[ \t\n\f\r]*[|;][ \t\n\f\r]*", ";", text.strip(TRIM_CHARS))
    return unified.split(";")


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_split_locations_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(split_locations("t")).collect()]
    assert got == [python_split(t) for t in texts]


@settings(max_examples=5, deadline=None)
@given(TEXTS)
def test_word_count_matches_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [len(re.findall(r"[^ \t\n\f\r]+", t)) for t in texts]


def python_hash(title, content, location, departments, offices, url):
    collapsed = None if content is None else re.sub(r"[ \t\n\f\r]+", " ", content.strip(TRIM_CHARS))
    locations = None if location is None else ",".join(sorted(python_split(location)))

    def names(items):
        return None if items is None else ",".join(sorted(n for n in items if n is not None))

    parts = [title, collapsed, locations, names(departments), names(offices), url]
    return hashlib.md5("||".join("" if p is None else p for p in parts).encode()).hexdigest()


NAMES = st.one_of(st.none(), st.lists(st.one_of(st.none(), st.sampled_from(
    ["Eng", "Data", "HQ", "a,b", "Zürich", ""])), max_size=4))
ROWS = st.lists(st.tuples(
    st.one_of(st.none(), st.sampled_from(["Engineer", "Data Analyst", " Lead "])),
    st.one_of(st.none(), TEXTS.map(" ".join)),
    st.one_of(st.none(), TEXTS.map("".join)),
    NAMES, NAMES,
    st.one_of(st.none(), st.just("https://example.com/1"))), min_size=1, max_size=20)


@settings(max_examples=5, deadline=None)
@given(ROWS)
def test_content_hash_matches_rule_and_ignores_order(spark, rows):
    shuffled = []
    for title, content, location, departments, offices, url in rows:
        rng = random.Random(len(shuffled))
        d = None if departments is None else rng.sample(departments, len(departments))
        o = None if offices is None else rng.sample(offices, len(offices))
        shuffled.append((title, content, location, d, o, url))
    schema = ("title string, content string, location string, departments array<string>, "
              "offices array<string>, url string")

    def hashed(data):
        df = spark.createDataFrame(data, schema)
        as_structs = [F.transform(c, lambda x: F.struct(x.alias("name"))) for c in ("departments", "offices")]
        return [r[0] for r in df.select(content_hash(
            "title", "content", "location", as_structs[0], as_structs[1], "url")).collect()]

    assert hashed(rows) == [python_hash(*r) for r in rows]
    assert hashed(shuffled) == hashed(rows)
