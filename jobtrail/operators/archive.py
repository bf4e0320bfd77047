"""Raw-archive sync: which local files to copy to the remote archive.

Listings are (path, md5, bytes) tables with ``md5`` as base64 of the raw
digest.  Decisions are equi-joins on the exact path, so they shuffle by path
and scale with the number of files; no listing is ever brought to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Raw files the archive covers: snapshots under extracted/ ending .json.gz,
# and run logs and manifests directly under runs/.
CANDIDATE_PATTERN = (
    "^(extracted/.*\\.json\\.gz|runs/[^/]+\\.jsonl|runs/[^/]+\\.meta\\.json)$"
)
# Files rewritten in place (manifests), copied again when their checksum
# changes; every other candidate is write-once.
MUTABLE_PATTERN = "\\.meta\\.json$"


def is_candidate(path: str = "path", pattern: str = CANDIDATE_PATTERN) -> F.Column:
    return F.col(path).rlike(pattern)


def file_kind(path="path") -> F.Column:
    p = F.col(path)
    return (F.when(p.startswith("extracted/"), F.lit("snapshot"))
            .when(p.endswith(".jsonl"), F.lit("run_log"))
            .when(p.endswith(".meta.json"), F.lit("manifest"))
            .otherwise(F.lit("other")))


def archive_listing(local: DataFrame, pattern: str = CANDIDATE_PATTERN) -> DataFrame:
    """Upload candidates among the local files, zero-byte ones included."""
    return local.where(is_candidate("path", pattern)).select("path", "md5", "bytes")


def sync_plan(local: DataFrame, remote: DataFrame, pattern: str = CANDIDATE_PATTERN,
              mutable: str | None = MUTABLE_PATTERN) -> DataFrame:
    """``upload`` when a candidate is absent remotely, or is a manifest whose
    checksum differs; ``skip`` otherwise.  Logs and snapshots are write-once,
    so a changed one is still skipped.  Without ``mutable`` every file is
    write-once, and no checksum is looked at."""
    candidates = archive_listing(local, pattern).select("path", "md5")
    remote_md5 = remote.select("path", F.col("md5").alias("remote_md5"), F.lit(True).alias("stored"))
    joined = candidates.join(remote_md5, "path", "left")
    upload = F.col("stored").isNull()
    if mutable:
        upload |= F.col("path").rlike(mutable) & ~F.col("md5").eqNullSafe(F.col("remote_md5"))
    return joined.select(
        "path", F.when(upload, F.lit("upload")).otherwise(F.lit("skip")).alias("action"))


def sync_summary(local: DataFrame, remote: DataFrame, copy_results: DataFrame | None = None,
                 pattern: str = CANDIDATE_PATTERN, mutable: str | None = MUTABLE_PATTERN) -> DataFrame:
    """One row of counts for one sync.  ``copy_results`` (path, ok) holds the
    outcome of each attempted copy; without it nothing was attempted.

    Every input is tagged and unioned, so all counts come from one aggregate.
    """
    plan = sync_plan(local, remote, pattern, mutable).select(
        F.col("action").alias("tag"))
    others = local.select(F.when(is_candidate("path", pattern), F.lit("candidate"))
                          .otherwise(F.lit("not_candidate")).alias("tag"))
    remote_only = remote.select("path").join(local.select("path"), "path", "left_anti").select(
        F.lit("remote_only").alias("tag"))
    tagged = plan.unionByName(others).unionByName(remote_only)
    if copy_results is not None:
        tagged = tagged.unionByName(copy_results.where(~F.col("ok")).select(
            F.lit("failed").alias("tag")))
    counts = tagged.agg(
        F.count_if(F.col("tag") == "upload").alias("to_upload"),
        F.count_if(F.col("tag") == "skip").alias("to_skip"),
        F.count_if(F.col("tag") == "not_candidate").alias("not_candidates"),
        F.count_if(F.col("tag") == "remote_only").alias("remote_only"),
        F.count_if(F.col("tag") == "failed").alias("failed"),
    )
    return counts.withColumn("sync_failed", F.col("failed") > 0)


def integrity_report(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Every local and remote path, matched exactly, with its state."""
    left = local.select("path", F.col("md5").alias("local_md5"), F.col("bytes").alias("local_bytes"))
    right = remote.select("path", F.col("md5").alias("remote_md5"),
                          F.col("bytes").alias("remote_bytes"))
    both = left.join(right, "path", "full")
    state = (F.when(F.col("remote_md5").isNull() & F.col("remote_bytes").isNull(), F.lit("local_only"))
             .when(F.col("local_md5").isNull() & F.col("local_bytes").isNull(), F.lit("remote_only"))
             .when(F.col("local_md5").eqNullSafe(F.col("remote_md5"))
                   & F.col("local_bytes").eqNullSafe(F.col("remote_bytes")), F.lit("same"))
             .otherwise(F.lit("differs")))
    return both.select("path", file_kind().alias("kind"), state.alias("state"),
                       "local_md5", "remote_md5")
