"""Where jobs keep the tables and checkpoints they write.

Everything is written under one shared root: the session's
``spark.checkpoint.dir`` when the cluster names one, else the catalog's
``spark.sql.warehouse.dir``.  A job never invents a machine-local temporary
folder, and each build gets its own fresh sub-folder, so nothing that belongs
to another run is ever overwritten or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints, or the warehouse dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, kind: str) -> str:
    """A new, unique folder under the shared root for one job's output."""
    return f"{shared_root(spark)}/jobtrail/{kind}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable: keep the cluster's folder if set,
    otherwise point it at a folder under the shared root."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    folder = configured or f"{shared_root(spark)}/jobtrail/checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame into reliable storage and return it with a
    short plan, so a lost executor recomputes from the checkpoint and not
    from the whole input."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write a DataFrame as Parquet in a fresh folder and read it back, so
    that several jobs can use it without computing it again."""
    folder = fresh_folder(df.sparkSession, kind)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
