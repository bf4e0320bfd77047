"""Copy planned raw files to the remote archive and report the sync.

The copy itself is distributed: the paths to upload are spread over tasks
and each task copies its own files with a pluggable copy function.  The default
copies between mounted folders and object stores alike.  Each file's outcome is a
row, so one failed copy fails the sync without hiding the others.

Run manifests change while their run goes on, and the archive keeps every version.
So manifests aren't copied by name: the latest one of a run takes the place of its
manifest in the copy.
"""

from __future__ import annotations

import posixpath
from collections.abc import Callable

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobtrail.operators.archive import sync_plan, sync_summary
from jobtrail.sources.raw_archive import MANIFEST_DIR, WRITE_ONCE_FILES, list_files, manifest_part, read_manifests, write_manifests
from jobtrail.storage import cut_lineage

Copier = Callable[[str, str, str], None]


def copy_file(source_root: str, target_root: str, path: str) -> None:
    """Copy one relative path between two folders, given as paths or addresses.
    The file gets its name only when it is complete."""
    source, source_base = fs.FileSystem.from_uri(source_root)
    target, target_base = fs.FileSystem.from_uri(target_root)
    folder, name = posixpath.split(posixpath.join(target_base, path))
    target.create_dir(folder)
    partial = posixpath.join(folder, f".{name}.partial")
    fs.copy_files(posixpath.join(source_base, path), partial, source_filesystem=source, destination_filesystem=target)
    target.move(partial, posixpath.join(folder, name))


def copy_uploads(plan: DataFrame, source_root: str, target_root: str,
                 copier: Copier = copy_file, tasks: int | None = None) -> DataFrame:
    """Copy every ``upload`` path of the plan; one (path, ok, error) row each.
    The copies are spread over ``tasks``, by default four for each core."""
    tasks = tasks or 4 * plan.sparkSession.sparkContext.defaultParallelism
    uploads = plan.where(F.col("action") == "upload").select("path").repartition(tasks)

    def copy_batches(batches):
        for batch in batches:
            oks, errors = [], []
            for path in batch["path"]:
                try:
                    copier(source_root, target_root, path)
                    oks.append(True)
                    errors.append(None)
                except Exception as exc:
                    oks.append(False)
                    errors.append(f"{type(exc).__name__}: {exc}")
            yield pd.DataFrame({"path": batch["path"], "ok": oks, "error": errors})

    return uploads.mapInPandas(copy_batches, "path string, ok boolean, error string")


class SyncFailed(RuntimeError):
    """At least one planned copy failed."""


def _unless_missing(read: Callable[[], DataFrame], otherwise: DataFrame) -> DataFrame:
    """What is read from a folder, or ``otherwise`` if there is no folder yet."""
    try:
        return read()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        return otherwise


def sync_archive(spark: SparkSession, local_root: str, remote_root: str, results_path: str, *,
                 pattern: str | None = None, mutable: str | None = None,
                 copier: Copier = copy_file) -> DataFrame:
    """List both sides, copy what is missing, store each copy's outcome under
    ``results_path`` and return the summary row.  Raises ``SyncFailed`` when any
    copy failed.

    By default this copies the files and manifests of the library's own raw archive.
    For archives of another layout, ``pattern`` says which files to copy and
    ``mutable`` which of them are rewritten in place; those are copied again when
    their checksum changes, for which all files are read.
    """
    local = list_files(spark, local_root, checksums=bool(mutable))
    remote = _unless_missing(lambda: list_files(spark, remote_root, checksums=bool(mutable)), local.where("false"))
    if pattern:
        return copy_planned(spark, local, remote, local_root, remote_root, results_path, pattern=pattern, mutable=mutable, copier=copier)
    is_manifest = F.col("path").startswith(f"{MANIFEST_DIR}/")
    summary = copy_planned(spark, local.where(~is_manifest), remote.where(~is_manifest), local_root, remote_root, results_path,
                           pattern=WRITE_ONCE_FILES, mutable=None, copier=copier)
    replaced, kept = replace_manifests(spark, local_root, remote_root)
    return summary.withColumns({"to_upload": F.col("to_upload") + replaced, "to_skip": F.col("to_skip") + kept})


def replace_manifests(spark: SparkSession, local_root: str, remote_root: str) -> tuple[int, int]:
    """Bring the copy's manifests up to date: how many of their folders had new or
    changed ones, and how many had none.  Manifests that only the copy has stay."""
    current = read_manifests(spark, local_root)
    copied = _unless_missing(lambda: read_manifests(spark, remote_root), current.where("false"))
    changed = cut_lineage(current.subtract(copied))
    replaced, folders = (runs.select(manifest_part()).distinct().count() for runs in (changed, current))
    if replaced:
        write_manifests(changed, remote_root)
    return replaced, folders - replaced


def copy_planned(spark: SparkSession, local: DataFrame, remote: DataFrame, local_root: str,
                 remote_root: str, results_path: str, *, pattern: str, mutable: str | None,
                 copier: Copier = copy_file) -> DataFrame:
    """``sync_archive`` for two listings that exist already."""
    # The summary reads both listings after the copies: keep them as they are now.
    local, remote = cut_lineage(local), cut_lineage(remote)
    plan = sync_plan(local, remote, pattern, mutable)
    copy_uploads(plan, local_root, remote_root, copier).write.mode("overwrite").parquet(results_path)
    results = spark.read.parquet(results_path)
    summary = sync_summary(local, remote, results, pattern, mutable).collect()[0]
    if summary["sync_failed"]:
        raise SyncFailed(f"{summary['failed']} of {summary['to_upload']} copies failed")
    return spark.createDataFrame([summary])
