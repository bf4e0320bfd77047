"""What data-role postings ask for: their vocabulary by month and the skills that
go together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.functions import body_words
from jobtrail.operators.demand import SKILLS, is_data_role, terms_mentioned


def vocabulary_by_month(obs: DataFrame, content: DataFrame) -> DataFrame:
    """Per month and word: the data-role postings and the others that have it in a
    body observed that month, and their shares of all postings of their kind.

    A posting is a data role in a month when one of its titles that month is.
    ``content`` has each version's body once (content_hash, content), so a body is
    split into words once however often it was observed.
    """
    month = F.trunc("dt", "month").alias("month")
    seen = obs.where(F.col("job_id").isNotNull()).groupBy(month, "job_id", "content_hash").agg(
        F.bool_or(is_data_role(F.col("title"))).alias("data_role"))
    words = content.select("content_hash", F.array_distinct(body_words("content")).alias("words"))
    postings = seen.join(words, "content_hash", "left").groupBy("month", "job_id").agg(
        F.bool_or("data_role").alias("data_role"),
        # A posting has few versions in a month.
        F.array_distinct(F.flatten(F.collect_list("words"))).alias("words"))

    def counted(column: str) -> list:
        return [F.count_if("data_role").alias(f"data_{column}"), F.count_if(~F.col("data_role")).alias(f"other_{column}")]

    totals = seen.groupBy("month", "job_id").agg(F.bool_or("data_role").alias("data_role")).groupBy("month").agg(*counted("all"))
    having = postings.select("month", "data_role", F.explode("words").alias("word")).groupBy("month", "word").agg(*counted("postings"))
    return having.join(totals, "month").select(
        "month", "word", "data_postings", "other_postings",
        F.try_divide("data_postings", "data_all").alias("data_share"),
        F.try_divide("other_postings", "other_all").alias("other_share"))


def skill_pairs(jobs: DataFrame) -> DataFrame:
    """Pairs of tracked skills that data-role postings ask for together, and how
    much more often than if skills were independent (``lift``).

    ``jobs`` has job_id, title and content, one row per observation; a posting
    asks for all that any of its bodies mentions.  Each observation becomes one
    bit per skill, so a posting's history adds up before it is shuffled.
    """
    skills = sorted(SKILLS)
    bit = F.create_map(*[x for i, s in enumerate(skills) for x in (F.lit(s), F.lit(1 << i))])
    mask = F.aggregate(terms_mentioned(F.col("content"), skills), F.lit(0), lambda total, s: total.bitwiseOR(bit[s]))
    postings = jobs.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(
        F.bool_or(is_data_role(F.col("title"))).alias("data_role"), F.bit_or(mask).alias("mask")).where("data_role")
    # At most one row for each set of skills that postings ask for.
    sets = postings.groupBy("mask").agg(F.count(F.lit(1)).alias("n"))
    asked = F.filter(F.array(*map(F.lit, skills)), lambda s: F.col("mask").bitwiseAND(bit[s]) != 0)
    single = sets.select("n", F.explode(asked).alias("skill")).groupBy("skill").agg(F.sum("n").alias("postings"))
    pairs = F.flatten(F.transform(asked, lambda a: F.transform(F.filter(asked, lambda b: b > a), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    both = sets.select("n", F.explode(pairs).alias("pair")).groupBy("pair.skill_a", "pair.skill_b").agg(F.sum("n").alias("postings"))
    total = sets.agg(F.sum("n").alias("total"))
    return (both.join(single.select(F.col("skill").alias("skill_a"), F.col("postings").alias("postings_a")), "skill_a")
            .join(single.select(F.col("skill").alias("skill_b"), F.col("postings").alias("postings_b")), "skill_b")
            .join(F.broadcast(total), F.lit(True))
            .select("skill_a", "skill_b", "postings", "postings_a", "postings_b",
                    (F.col("postings") * F.col("total") / (F.col("postings_a") * F.col("postings_b"))).alias("lift")))
