"""Full-text search over postings by a stored word index.

The index has one row for each posting and word, with how often the posting has
it and how long the posting is, so that a search scores postings from these rows
alone.  Rows are sorted by word in folders by the word's hash: a search opens the
folders of its own words and reads few row groups there, whatever the index holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobtrail.functions import body_words
from jobtrail.operators.content import dedup_content
from jobtrail.operators.lifecycle import close_postings, job_rollup
from jobtrail.storage import stored

FOLDERS = 32

# How soon repeats of a word stop counting, and how much length counts against a
# posting (the usual constants k1 and b of this ranking).
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def open_postings(obs: DataFrame, staged_log: DataFrame, bodies: DataFrame) -> DataFrame:
    """Open postings with the board, title and body of their latest observation.

    ``bodies`` has (content_hash, dt, content, departments, offices).  Bodies of
    one hash differ in white space only, so any of them has the same words.
    """
    latest = job_rollup(obs.where(F.col("job_id").isNotNull()), ["company_slug", "title", "content_hash"])
    still_open = close_postings(latest, staged_log).where(~F.col("is_closed"))
    needed = dedup_content(bodies.join(still_open.select("content_hash"), "content_hash", "left_semi"))
    return still_open.join(needed.select("content_hash", "content"), "content_hash", "left").select(
        "job_id", "company_slug", "title", "content")


def _folder(word) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS))


@dataclass
class SearchIndex:
    """The index stored under ``root``."""

    spark: SparkSession
    root: str

    def build(self, postings: DataFrame) -> SearchIndex:
        """Index postings (job_id, company_slug, title, content), one row each.
        A NULL title or body has no words."""
        text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("content", F.lit("")))
        read = stored(postings.select("job_id", "company_slug", "title", body_words(text).alias("words")), "read_postings")
        length = F.size("words").cast("long")
        read.select("job_id", "company_slug", "title", length.alias("length")).write.parquet(f"{self.root}/postings")
        read.agg(F.count(F.lit(1)).alias("postings"), F.avg(length).alias("mean_length")).write.parquet(f"{self.root}/totals")
        words = read.select("job_id", length.alias("length"), F.explode("words").alias("word")).groupBy("word", "job_id").agg(
            F.count(F.lit(1)).alias("times"), F.first("length").alias("length"))
        # Sorting by range spreads the postings of a common word over tasks.
        (words.withColumn("folder", _folder("word")).repartitionByRange("folder", "word", "job_id")
         .sortWithinPartitions("folder", "word", "job_id").write.partitionBy("folder").parquet(f"{self.root}/words"))
        return self

    def search(self, query: str, k: int = 50) -> DataFrame:
        """The ``k`` postings that match the words of ``query`` best: (rank,
        job_id, company_slug, title, score).

        A word counts more the fewer postings have it, and the more often a short
        posting has it.  Postings without any of the words are left out; of equal
        scores the smallest job_id comes first.
        """
        asked = self.spark.range(1).select(F.explode(F.array_distinct(body_words(F.lit(query)))).alias("word")).select("word", _folder("word").alias("folder")).collect()
        schema = "rank bigint, job_id bigint, company_slug string, title string, score double"
        totals = self.spark.read.parquet(f"{self.root}/totals").first()
        if not asked or not totals["mean_length"]:
            return self.spark.createDataFrame([], schema)
        hits = self.spark.read.schema("word string, job_id bigint, times bigint, length bigint, folder bigint").parquet(f"{self.root}/words").where(
            F.col("folder").isin([r["folder"] for r in asked]) & F.col("word").isin([r["word"] for r in asked]))
        found = {r["word"]: r["n"] for r in hits.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
        rarity = F.lit(0.0)
        for word, n in found.items():
            rarity = F.when(F.col("word") == word, F.log(F.lit(1 + (totals["postings"] - n + 0.5) / (n + 0.5)))).otherwise(rarity)
        relative = F.col("length") / totals["mean_length"]
        weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * relative))
        best = hits.groupBy("job_id").agg(F.round(F.sum(weight), 6).alias("score")).where("score > 0").orderBy(F.desc("score"), "job_id").limit(k)
        # At most k rows, so their order fits one array.
        ranked = best.agg(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "job_id"))).alias("best")).select(F.posexplode("best").alias("place", "hit"))
        top = ranked.select((F.col("place") + 1).cast("long").alias("rank"), F.col("hit.job_id").alias("job_id"), (-F.col("hit.minus")).alias("score"))
        return self.spark.read.parquet(f"{self.root}/postings").join(F.broadcast(top), "job_id").select("rank", "job_id", "company_slug", "title", "score")
