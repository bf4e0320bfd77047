"""The crawler's raw archive as files: gzip JSON snapshots partitioned by
date, and run logs and manifests as JSON lines.

Writers never overwrite files: snapshots, log rows and manifests are appended
(Spark names every output file uniquely per job), and of a run's manifests the
one written last counts.  Readers declare their
schemas, so a field missing from a whole batch of files still reads as NULL
and no inference pass runs.  A snapshot that is torn or whose fields have other
types is set aside, so that it neither stops a build nor passes for an empty
board; malformed run logs and manifests fail the read.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobtrail.operators.copies import without_copies
from jobtrail.operators.staging import reply_job_count

# Fields the warehouse reads from a stored reply.  Other fields in the files
# are ignored on read but kept in the files.
SNAPSHOT_READ_SCHEMA = (
    "run_id string, company string, extracted_at string, "
    "data struct<jobs: array<struct<id: bigint, internal_job_id: bigint, title: string, "
    "content: string, absolute_url: string, company_name: string, employment: string, "
    "language: string, updated_at: string, first_published: string, "
    "location: struct<name: string>, departments: array<struct<id: bigint, name: string>>, "
    "offices: array<struct<id: bigint, name: string, location: string>>>>>"
)
RUN_LOG_SCHEMA = (
    "run_id string, extracted_at string, logged_at string, slug string, status string, "
    "job_count bigint, error string"
)
MANIFEST_SCHEMA = (
    "run_id string, extracted_at string, expected_companies bigint, status string, "
    "completed_at string, logged_companies bigint, failed_companies bigint"
)
SEED_SCHEMA = "companies array<struct<slug: string, verified: boolean>>"

SNAPSHOT_DIR = "extracted"
RUN_LOG_DIR = "runs/log"
MANIFEST_DIR = "runs/manifests"

# Folders that the manifests are spread over by run id.  With one for each run,
# listing and writing them would take longer than all the rest of a large archive.
MANIFEST_PARTS = 16

# Snapshot and log files, which are copied by name.  Manifests are copied by run.
WRITE_ONCE_FILES = f"^({SNAPSHOT_DIR}/.*\\.gz|{RUN_LOG_DIR}/.*\\.json)$"


# -- writers -----------------------------------------------------------------------

def write_snapshots(snapshots: DataFrame, root: str) -> None:
    """Append each distinct reply as one gzip JSON line under ``extracted/dt=...``.

    The whole ``data`` struct is serialised, so fields the warehouse never
    reads are kept; a reply delivered twice is written once.
    """
    lines = without_copies(snapshots, F.col("run_id"), F.col("company")).select(
        "dt", F.to_json(F.struct("run_id", "company", "extracted_at", "data")).alias("value"))
    (lines.write.mode("append").partitionBy("dt").option("compression", "gzip")
     .text(f"{root}/{SNAPSHOT_DIR}"))


def append_run_log(raw_log: DataFrame, root: str) -> None:
    """Append run-log rows as JSON lines with all seven fields, NULLs included."""
    (raw_log.select(*[c.split(" ")[0] for c in RUN_LOG_SCHEMA.split(", ")])
     .write.mode("append").option("ignoreNullFields", False).json(f"{root}/{RUN_LOG_DIR}"))


def manifest_part() -> F.Column:
    """The folder of a run's manifests, a number below ``MANIFEST_PARTS``."""
    return F.pmod(F.crc32(F.coalesce("run_id", F.lit(""))), F.lit(MANIFEST_PARTS)).alias("part")


def write_manifests(manifests: DataFrame, root: str) -> None:
    """Write each run's manifest as its current state, which takes the place of
    that run's earlier manifest."""
    now = datetime.now(timezone.utc).isoformat(timespec="microseconds")
    (manifests.withColumns({"written_at": F.lit(now), "part": manifest_part()}).repartition("part")
     .write.mode("append").option("ignoreNullFields", False).partitionBy("part").json(f"{root}/{MANIFEST_DIR}"))


def write_archive(snapshots: DataFrame, raw_log: DataFrame, manifests: DataFrame, root: str) -> None:
    """Store a batch in archive order: snapshots first, then the log rows that
    vouch for them, then the manifests."""
    write_snapshots(snapshots, root)
    append_run_log(raw_log, root)
    write_manifests(manifests, root)


# -- readers -----------------------------------------------------------------------

def parsed_reply(line: F.Column) -> F.Column:
    """A snapshot line as a struct.  Its field ``unreadable`` has the whole line if
    that is torn or has fields of other types than the schema's."""
    return F.from_json(line, SNAPSHOT_READ_SCHEMA + ", unreadable string", {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"})


def _snapshot_lines(spark: SparkSession, root: str, glob: str | None) -> DataFrame:
    reader = spark.read.schema("value string, dt date")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.text(f"{root}/{SNAPSHOT_DIR}").where("trim(value) != ''")


def read_snapshots(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Stored replies with ``dt`` taken from the folder name, without those set
    aside (:func:`read_set_aside`).

    ``glob`` restricts file names (``*.json.gz`` for archives that name one
    file per board and run, which also skips ``.tmp`` leftovers).
    """
    # As a generated row each line is parsed once, however many fields are used.
    readable = F.filter(F.array(parsed_reply(F.col("value"))), lambda r: r["unreadable"].isNull())
    return _snapshot_lines(spark, root, glob).select("dt", F.inline(readable)).select("run_id", "company", "extracted_at", "data", "dt")


def read_set_aside(spark: SparkSession, root: str, glob: str | None = None) -> DataFrame:
    """Stored replies that can't be read: (run_id, company, dt, line), with the run
    and the board as far as the line tells them."""
    unreadable = F.filter(F.array(parsed_reply(F.col("value"))), lambda r: r["unreadable"].isNotNull())
    return _snapshot_lines(spark, root, glob).select("dt", F.inline(unreadable)).select("run_id", "company", "dt", F.col("unreadable").alias("line"))


def trusted_log(raw_log: DataFrame, set_aside: DataFrame) -> DataFrame:
    """The run log with ``failed`` for every reply that can't be read, so that the
    postings missing from it don't count as closed."""
    unread = set_aside.select("run_id", F.col("company").alias("slug"), F.lit(True).alias("unread")).dropna().distinct()
    marked = raw_log.join(unread, ["run_id", "slug"], "left")
    failed = F.col("unread").isNotNull() & (F.col("status") != "failed")
    return marked.select(
        "run_id", "extracted_at", "logged_at", "slug",
        F.when(failed, "failed").otherwise(F.col("status")).alias("status"),
        F.when(~failed, F.col("job_count")).alias("job_count"),
        F.when(failed, "the stored reply can't be read").otherwise(F.col("error")).alias("error"))


def read_run_log(spark: SparkSession, root: str, path: str = RUN_LOG_DIR,
                 glob: str | None = None) -> DataFrame:
    """Run-log rows (``*.jsonl`` files when ``glob`` is given)."""
    reader = spark.read.schema(RUN_LOG_SCHEMA).option("mode", "FAILFAST")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.json(f"{root}/{path}")


def read_manifests(spark: SparkSession, root: str, path: str = MANIFEST_DIR,
                   glob: str | None = None, multi_line: bool = False) -> DataFrame:
    """One row per run's current manifest, which is the one written last.  Manifests
    in a folder named after their run are older than all others.

    Archives that keep one pretty-printed ``<run_id>.meta.json`` per run
    beside the logs are read with ``path="runs"``, ``glob="*.meta.json"``
    and ``multi_line=True``.
    """
    reader = spark.read.schema(MANIFEST_SCHEMA + ", written_at string").option("mode", "FAILFAST")
    if path == MANIFEST_DIR:
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if multi_line:
        reader = reader.option("multiLine", True)
    folder_run = F.regexp_extract("_metadata.file_path", "/run_id=([^/]+)/[^/]*$", 1)
    for _ in range(2):  # escaped once as a folder's name and once as an address
        folder_run = F.url_decode(F.replace(folder_run, F.lit("+"), F.lit("%2B")))
    written = reader.json(f"{root}/{path}").withColumn("run_id", F.coalesce("run_id", F.nullif(folder_run, F.lit(""))))
    latest = F.max("written_at").over(Window.partitionBy("run_id"))
    return written.withColumn("latest", latest).where(F.col("written_at").eqNullSafe(F.col("latest"))).select(
        *[c.split(" ")[0] for c in MANIFEST_SCHEMA.split(", ")])


def read_seed_list(spark: SparkSession, path: str) -> DataFrame:
    """The seed document's ``companies`` entries as (slug, verified) rows.

    A mistyped flag reads as NULL and is never fetched.
    """
    doc = spark.read.schema(SEED_SCHEMA).option("multiLine", True).json(path)
    return doc.select(F.inline("companies"))


def archive_contents(spark: SparkSession, root: str) -> DataFrame:
    """What an archive holds of each run: boards with a snapshot, their postings,
    log rows, failed ones, and the manifest's status."""
    replies = read_snapshots(spark, root).groupBy("run_id", "company").agg(F.max(reply_job_count()).alias("jobs"))
    parts = [
        replies.select("run_id", F.lit(1).alias("snapshots"), "jobs"),
        read_run_log(spark, root).select("run_id", F.lit(1).alias("log_rows"), (F.col("status") == "failed").cast("int").alias("failed_rows")),
        read_manifests(spark, root).select("run_id", F.col("status").alias("manifest_status"))]
    counts = ("snapshots", "jobs", "log_rows", "failed_rows")
    rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return rows.groupBy("run_id").agg(
        *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts), F.max("manifest_status").alias("manifest_status"))


def stored_reply_counts(snapshots: DataFrame) -> DataFrame:
    """One row per (run_id, company) read back: its date and job count."""
    return snapshots.groupBy("run_id", "company").agg(
        F.max("dt").alias("dt"), F.max(reply_job_count()).alias("jobs"))


# -- file listings -----------------------------------------------------------------

def list_files(spark: SparkSession, root: str, *, checksums: bool = True) -> DataFrame:
    """Every file under ``root`` as (path, md5, bytes) with the path
    relative to ``root`` and the MD5 as base64 of the raw digest.  Without
    ``checksums`` the MD5 is NULL and no file's content is read.

    Spark's file listing skips names starting with ``_`` or ``.``.  Its scans also
    skip empty files; those are taken from the names that the listing holds.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    folder = re.sub("^file:/+", "/", root).rstrip("/")
    found = files.select("path", F.col("length").alias("bytes"), *([F.md5("content").alias("digest")] if checksums else []))
    names = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "name string")
    same = F.regexp_replace("name", "^file:/+", "/") == F.regexp_replace("path", "^file:/+", "/")
    digest = F.coalesce("digest", F.md5(F.lit(""))) if checksums else F.lit(None).cast("string")
    return names.join(found, same, "left").select(
        F.regexp_replace("name", f"^.*?\\Q{folder}/\\E", "").alias("path"),
        F.base64(F.unhex(digest)).alias("md5"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"))
