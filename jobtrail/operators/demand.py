"""Demand reports: skills, data roles, places, departments and posting mixes.

Term matching runs as one regular-expression pass per body: a single
alternation finds every listed term with letter/digit boundaries, and the
matches are mapped back to the canonical spelling.  Distinct-posting counts
first reduce to distinct (week, term, job) keys, which spreads even the
busiest board over many reducers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobtrail.functions import trim_blank, utc_date, week_start

# Skills tracked in posting bodies, spelled as reported.
SKILLS = [
    "SQL", "Python", "dbt", "Spark", "Kafka", "Airflow", "Snowflake", "BigQuery",
    "Databricks", "Looker", "Tableau", "Power BI", "Terraform", "Kubernetes",
    "Docker", "AWS", "GCP", "Azure", "Scala", "Java", "TypeScript", "PostgreSQL",
    "Flink", "Redshift", "Pandas",
]

# Words and phrases that make a title a data role.
DATA_ROLE_TERMS = ["data", "analytics", "analyst", "bi", "ml", "machine learning"]

_BEFORE = "(?<![\\p{L}\\p{N}])"
_AFTER = "(?![\\p{L}\\p{N}])"


def term_pattern(terms: list[str]) -> str:
    """Case-insensitive alternation of literal terms, each with no letter or
    digit directly before or after it.  Longer terms are tried first."""
    ordered = sorted(terms, key=len, reverse=True)
    return f"(?iu){_BEFORE}(" + "|".join(f"\\Q{t}\\E" for t in ordered) + f"){_AFTER}"


def terms_mentioned(text, terms: list[str]) -> F.Column:
    """Distinct canonical terms found in the text; NULL text gives []."""
    lookup = F.create_map(*[x for t in terms for x in (F.lit(t.lower()), F.lit(t))])
    found = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(term_pattern(terms)), 1)
    # Letters beyond ASCII that match s, i and k regardless of case.
    return F.array_distinct(F.transform(found, lambda m: lookup[F.lower(F.translate(m, "ſıİ\u212a", "siik"))]))


def skill_demand_by_week(jobs: DataFrame) -> DataFrame:
    """Per week and skill: distinct postings whose raw body mentions it, out
    of the distinct postings observed that week.

    ``jobs`` has job_id, dt and content (one row per observation).
    """
    weekly = jobs.select(
        "job_id", week_start("dt").alias("week_start"),
        terms_mentioned(F.col("content"), SKILLS).alias("skills"))
    week_totals = weekly.select("week_start", "job_id").distinct().groupBy("week_start").agg(
        F.count(F.lit(1)).alias("week_postings"))
    mentions = weekly.select("week_start", "job_id", F.explode("skills").alias("skill")).distinct()
    counts = mentions.groupBy("week_start", "skill").agg(F.count(F.lit(1)).alias("postings"))
    return counts.join(week_totals, "week_start", "inner").select(
        "week_start", "skill", "postings", "week_postings",
        (F.col("postings") / F.col("week_postings")).alias("share"))


def is_data_role(title) -> F.Column:
    """True when a title names a data role; NULL titles are not data roles."""
    hit = F.regexp_like(title, F.lit(term_pattern(DATA_ROLE_TERMS)))
    return F.coalesce(hit, F.lit(False))


def data_role_share_by_week(obs: DataFrame) -> DataFrame:
    """Per week: distinct postings, those with a data-role title that week, and
    their share."""
    weekly = obs.select(week_start("dt").alias("week_start"), "job_id",
                        is_data_role(F.col("title")).alias("data_role"))
    per_job = weekly.groupBy("week_start", "job_id").agg(F.bool_or("data_role").alias("data_role"))
    counts = per_job.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if("data_role").alias("data_postings"))
    return counts.withColumn("share", F.col("data_postings") / F.col("postings"))


def location_demand(mart: DataFrame) -> DataFrame:
    """Postings per advertised place (distinct non-empty items of each row)."""
    places = mart.select(
        "job_id", "company_slug", "is_closed",
        F.explode(F.array_distinct(F.filter("location", lambda x: x != ""))).alias("place"))
    return places.groupBy("place").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~F.col("is_closed")).alias("open_postings"),
        F.count_distinct("company_slug").alias("boards"))


def department_demand(mart: DataFrame) -> DataFrame:
    """Postings per department name (distinct non-NULL names of each row)."""
    depts = mart.select(
        "job_id", "company_slug", "is_closed",
        F.explode(F.array_distinct(F.filter("departments", lambda x: x.isNotNull())))
        .alias("department"))
    return depts.groupBy("department").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~F.col("is_closed")).alias("open_postings"),
        F.count_distinct("company_slug").alias("boards"))


def employment_language_mix(mart: DataFrame) -> DataFrame:
    """Postings per raw (employment, language) pair; NULL is its own value."""
    return mart.groupBy("employment", "language").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~F.col("is_closed")).alias("open_postings"))


def multi_location_postings(mart: DataFrame) -> DataFrame:
    """Postings whose location string packs two or more places."""
    loc = F.col("location")
    return mart.where(F.size(loc) >= 2).select(
        "job_id", "company_slug",
        F.size(loc).alias("items"),
        F.size(F.array_distinct(F.filter(loc, lambda x: x != ""))).cast("long").alias("distinct_items"),
        F.array_contains(loc, "").alias("has_empty_item"))


def internal_job_groups(jobs: DataFrame) -> DataFrame:
    """Internal jobs advertised as two or more posting ids.

    ``jobs`` has internal_job_id, job_id, company_slug and dt.  The id sets are
    built from distinct ids only, after a map-side reduction.
    """
    keyed = jobs.where(F.col("internal_job_id").isNotNull())
    groups = keyed.groupBy("internal_job_id").agg(
        F.array_sort(F.collect_set("job_id")).alias("posting_ids"),
        F.count_distinct("company_slug").alias("boards"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"))
    return groups.where(F.size("posting_ids") >= 2)


def posting_lifetime_stats(mart: DataFrame) -> DataFrame:
    """Per board: postings, closed ones, and the exact mean and median days
    observed of the closed ones (NULL when none closed)."""
    closed_days = F.when(F.col("is_closed"), F.col("days_observed"))
    return mart.groupBy("company_slug").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if("is_closed").alias("closed"),
        F.avg(closed_days).alias("mean_days_closed"),
        F.median(closed_days).cast("double").alias("median_days_closed"))


def survival_curve(mart: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of days listed; open postings are censored.

    Postings reduce to counts per duration first; the running product then
    covers one row per distinct duration.
    """
    per_t = mart.groupBy(F.col("days_observed").alias("t")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("is_closed").alias("events"))
    ordered = Window.orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    at_risk = per_t.withColumn("at_risk", F.sum("n").over(ordered))
    with_events = at_risk.where(F.col("events") > 0).withColumn(
        "factor", 1 - F.col("events") / F.col("at_risk"))
    upto = Window.orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    factors = F.collect_list("factor").over(upto)
    return with_events.select(
        F.col("t").cast("long").alias("t"),
        F.col("at_risk").cast("long").alias("at_risk"),
        F.col("events").cast("long").alias("events"),
        F.aggregate(factors, F.lit(1.0), lambda acc, x: acc * x).alias("survival"))


def first_published_lag(mart: DataFrame, obs: DataFrame) -> DataFrame:
    """Per board: days from publication to first sighting, for postings first
    published inside the span of observations."""
    span_start = obs.agg(F.min("dt")).first()[0]
    published = mart.where(F.col("first_published").isNotNull()).select(
        "company_slug", "first_seen", utc_date("first_published").alias("pub"))
    inside = published.where(F.col("pub") >= F.lit(span_start))
    lagged = inside.select("company_slug", F.datediff("first_seen", "pub").alias("lag"))
    return lagged.groupBy("company_slug").agg(
        F.count(F.lit(1)).alias("postings"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("mean_lag"))


# Plain-text bodies at or under this many words are stubs: a bare link, a
# single sentence pointing elsewhere, or an empty body.
STUB_MAX_WORDS = 25

_URL = "(?i)\\bhttps?://\\S+|\\bwww\\.\\S+"


def stub_postings(mart: DataFrame, max_words: int = STUB_MAX_WORDS) -> DataFrame:
    """Postings whose plain-text body is only a few words, with whether it
    points elsewhere by a link."""
    stub = mart.where(F.col("content_word_count") <= max_words)
    return stub.select(
        "job_id", "company_slug", "title", "content_word_count", "content_text",
        F.coalesce(F.regexp_like("content_text", F.lit(_URL)), F.lit(False)).alias("has_link"),
        "is_closed")


# Currencies recognised in salary ranges, by symbol or ISO code.  Plain text keeps
# the entities of symbols as they are written.
CURRENCY_SYMBOLS = {"€": "EUR", "$": "USD", "£": "GBP", "&euro;": "EUR", "&pound;": "GBP"}
CURRENCY_CODES = ["EUR", "USD", "GBP", "CHF", "SEK", "NOK", "DKK", "PLN", "CZK", "CAD", "AUD"]

# An amount with or without separators between thousands, never part of a
# longer number; a currency code is a word of its own.
_AMOUNT = ("(?<![\\d.,])(?:\\d{1,3}(?:[ ,.\\u00a0']\\d{3})+|\\d+)(?!\\d)(?:[.,]\\d{1,2}(?!\\d))?"
           "(?:\\s?[kK]\\b)?")
_CUR = "(?:[€$£]|&euro;|&pound;|\\b(?:" + "|".join(CURRENCY_CODES) + ")\\b)"
# "and" joins two amounts only after "between"; a currency that the next amount
# follows belongs to that one.
SALARY_PATTERN = (
    f"(?i)(?:\\bbetween\\s+)?({_CUR})?\\s?({_AMOUNT})\\s*(?:-|–|—|to|bis|až|(?<=\\bbetween\\s.{{1,24}})and)\\s*({_CUR})?\\s?({_AMOUNT})\\s?({_CUR}(?!\\s?\\d))?"
    "(?:\\s*(?:gross\\s+)?(?:per|/|a)\\s*(year|yr|annum|month|mo|hour|hr))?"
)


def _amount(text) -> F.Column:
    digits = F.regexp_replace(text, "[^0-9.,kK]", "")
    thousands = F.lower(digits).endswith("k")
    core = F.regexp_replace(digits, "[kK]", "")
    whole = F.regexp_replace(core, "[.,](\\d{3})(?=([.,]\\d{3})*([.,]\\d{1,2})?$)", "$1")
    value = F.regexp_replace(whole, ",", ".").try_cast("double")
    return F.when(thousands, value * 1000).otherwise(value)


def salary_mentions(texts: DataFrame, keep: tuple[str, ...] = ("job_id", "company_slug")) -> DataFrame:
    """Salary ranges advertised in plain-text bodies, with currency, bounds
    and pay period when stated, beside the columns ``keep``.  A range needs a
    currency on either bound."""
    found = texts.select(
        *keep,
        F.posexplode(F.regexp_extract_all("content_text", F.lit(SALARY_PATTERN), 0)).alias("mention_no", "raw"))
    parts = found.select(
        *keep, "mention_no", "raw",
        *[F.regexp_extract("raw", SALARY_PATTERN, i).alias(f"g{i}") for i in range(1, 7)])
    symbol = F.create_map(*[x for k, v in CURRENCY_SYMBOLS.items() for x in (F.lit(k), F.lit(v))])
    cur_text = F.coalesce(*[F.when(F.col(g) != "", F.col(g)) for g in ("g1", "g3", "g5")])
    currency = F.coalesce(symbol[cur_text], F.upper(cur_text))
    period = (F.when(F.lower("g6").isin("year", "yr", "annum"), F.lit("year"))
              .when(F.lower("g6").isin("month", "mo"), F.lit("month"))
              .when(F.lower("g6").isin("hour", "hr"), F.lit("hour")))
    out = parts.select(
        *keep, F.col("mention_no").cast("long").alias("mention_no"),
        currency.alias("currency"),
        _amount(F.col("g2")).alias("salary_min"),
        _amount(F.col("g4")).alias("salary_max"),
        period.alias("period"),
        F.trim("raw").alias("raw_text"))
    return out.where(F.col("currency").isNotNull() & (F.col("salary_min") <= F.col("salary_max")))


def weekly_board_churn(lifecycle_df: DataFrame) -> DataFrame:
    """Per board and week: postings whose span touches the week, postings
    first seen in it, closed postings last seen in it, and the net change.

    Each posting expands to the Mondays of the weeks its span covers, so the
    work grows with postings times weeks listed, never with pairs of postings.
    """
    spans = lifecycle_df.select(
        "job_id", "company_slug", "first_seen", "last_seen", "is_closed",
        F.explode(F.sequence(week_start("first_seen"), week_start("last_seen"),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    weekly = spans.select(
        "company_slug", "week_start", "is_closed",
        (week_start("first_seen") == F.col("week_start")).alias("opened"),
        ((week_start("last_seen") == F.col("week_start")) & F.col("is_closed")).alias("closed"))
    counts = weekly.groupBy("company_slug", "week_start").agg(
        F.count(F.lit(1)).alias("listed"),
        F.count_if("opened").alias("opened"),
        F.count_if("closed").alias("closed"))
    return counts.withColumn("net_change", F.col("opened") - F.col("closed"))


def normalised_employment(c) -> F.Column:
    """Employment type with case, surrounding blanks and the separators
    ``-``, ``_`` and space folded: "Full-time", "full_time" and "FULL-TIME "
    all become ``full_time``.  NULL and blank stay NULL."""
    folded = F.regexp_replace(F.lower(trim_blank(c)), "[-_ ]+", "_")
    return F.when(folded != "", folded)


def employment_type_mix(mart: DataFrame) -> DataFrame:
    """Postings per normalised employment type, all and still open, with the
    number of raw spellings folded into each."""
    typed = mart.select("is_closed", "employment",
                        normalised_employment(F.col("employment")).alias("employment_type"))
    return typed.groupBy("employment_type").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(~F.col("is_closed")).alias("open_postings"),
        F.count_distinct("employment").alias("spellings"))
