"""Hand-worked vectors for the column functions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtrail.functions import (
    char_count, content_hash, html_unescape, split_locations, plain_text, word_count,
    parse_instant, utc_date, week_start,
)


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,items", [
    (" Berlin | Prague;Oslo ", ["Berlin", "Prague", "Oslo"]),
    ("Austin, TX", ["Austin, TX"]),
    ("A;;B;", ["A", "", "B", ""]),
    ("", [""]),
    (None, None),
])
def test_split_locations(spark, text, items):
    assert one(spark, split_locations, text) == items


def test_content_hash_vectors(spark):
    row = spark.createDataFrame(
        [("Data Engineer", " a \n b ", "Prague | Berlin", ["Eng", "Data"], ["HQ"], "https://example.com/1")],
        "t string, c string, l string, d array<string>, o array<string>, u string")
    structs = row.select(
        "t", "c", "l",
        F.transform("d", lambda x: F.struct(x.alias("name"))).alias("d"),
        F.transform("o", lambda x: F.struct(x.alias("name"))).alias("o"), "u")
    got = structs.select(content_hash("t", "c", "l", "d", "o", "u")).first()[0]
    assert got == "d1b020c6d3e73981a098f51874fdd279"
    nulls = spark.createDataFrame(
        [(None, None, None, None, None, None)],
        "t string, c string, l string, d array<struct<name:string>>, "
        "o array<struct<name:string>>, u string")
    assert nulls.select(content_hash("t", "c", "l", "d", "o", "u")).first()[0] == \
        "58f422b0439783eaccc97bcc232168d6"


def test_content_hash_ignores_order_and_reflow(spark):
    rows = spark.createDataFrame(
        [("T", "a  b", "X | Y", ["b", "a"]), ("T", "a b", "Y;X", ["a", "b"])],
        "t string, c string, l string, d array<string>")
    hashed = rows.select(content_hash(
        "t", "c", "l", F.transform("d", lambda x: F.struct(x.alias("name"))),
        F.lit(None).cast("array<struct<name:string>>"), F.lit("u")).alias("h"))
    assert hashed.distinct().count() == 1


@pytest.mark.parametrize("raw,decoded", [
    ("&amp;lt;p&amp;gt;", "&lt;p&gt;"),
    ("it&#39;s&nbsp;ok", "it's ok"),
    ("&#8217; &LT;", "&#8217; &LT;"),
])
def test_html_unescape(spark, raw, decoded):
    assert one(spark, html_unescape, raw) == decoded


@pytest.mark.parametrize("html,text,chars,words", [
    ("&amp;lt;p&amp;gt;Hello&amp;lt;/p&amp;gt;", "Hello", 5, 1),
    ("Skills:<ul><li>A b</li>\n <LI class='x'>C</LI><li></li></ul>", "Skills:\n• A b\n• C", 17, 6),
    ("a<script>if (x) {}</script>b <style>p</style>c", "a b c", 5, 3),
    ("a<!-- <p>no</p> -->b<BR/>c<br class='x'>d", "a b\nc\nd", 7, 4),
    ("<tr><td>a</td><td>b</td></tr>", "a\nb", 3, 2),
    ("<p>two\n words</p>\n\n<p> </p><p><b>bo</b>ld</p>", "two words\nbold", 14, 3),
    ("5 &amp;amp;lt; 6 and 7 &lt; 8", "5 < 6 and 7 < 8", 15, 7),
    ("a\u200bb\u00a0c", "ab c", 4, 2),
    ("<pre>x</pre><preface>y", "x\ny", 3, 2),
    ("", "", 0, 0),
])
def test_plain_text_and_counts(spark, html, text, chars, words):
    df = spark.createDataFrame([(html,)], "v string").select(plain_text("v").alias("t"))
    row = df.select("t", char_count("t").alias("c"), word_count("t").alias("w")).first()
    assert (row["t"], row["c"], row["w"]) == (text, chars, words)


def test_plain_text_null(spark):
    assert one(spark, plain_text, None) is None


def test_instants_keep_their_offset_and_dates_are_utc(spark):
    df = spark.createDataFrame([("2024-09-02T00:30:00+02:00",)], "v string")
    row = df.select(utc_date(parse_instant("v")).alias("d")).first()
    assert str(row["d"]) == "2024-09-01"


def test_bad_instant_is_an_error(spark):
    df = spark.createDataFrame([("yesterday",)], "v string").select(parse_instant("v"))
    with pytest.raises(Exception):
        df.collect()


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([("2024-09-08",), ("2024-09-09",)], "v string").select(
        week_start(F.to_date("v")).cast("string").alias("w"))
    assert [r["w"] for r in df.collect()] == ["2024-09-02", "2024-09-09"]


def test_entities_are_decoded_in_one_pass_over_the_text(spark):
    from jobtrail.functions.text import HTML_ENTITIES, html_unescape

    # Made-up texts: layered, unknown, unfinished and adjoining entities.
    texts = ["&amp;lt;p&amp;gt;", "a & b; c", "&", "", None, "&lt", "&lt;&gt;", "&&amp;;", "&LT;", "&unknown; &copy;", "\u00e9&#39;\u00e9;"]

    def one_by_one(text):
        for entity, char in HTML_ENTITIES:
            text = text.replace(entity, char)
        return text

    decoded = spark.createDataFrame([(t,) for t in texts], "t string").select("t", html_unescape("t").alias("d"))
    assert {r["t"]: r["d"] for r in decoded.collect()} == {t: t if t is None else one_by_one(t) for t in texts}
    assert "replace(" not in decoded._jdf.queryExecution().optimizedPlan().toString()
