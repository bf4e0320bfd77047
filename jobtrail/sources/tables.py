"""Readers for the crawler's tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``.  Readers return lazy DataFrames;
Catalyst prunes the nested ``data.jobs`` fields that a query never touches and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "board_seeds",
    "board_snapshots",
    "run_log",
    "run_manifests",
    "local_files",
    "remote_objects",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the archive folder."""
    return spark.read.parquet(table_path(folder, name))


def board_seeds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "board_seeds")


def board_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "board_snapshots")


def run_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_log")


def run_manifests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "run_manifests")


def local_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "local_files")


def remote_objects(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "remote_objects")
