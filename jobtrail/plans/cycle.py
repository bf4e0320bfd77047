"""The daily schedule: crawl the boards, copy the archive, advance the warehouse.

The crawl comes first; copy and build then both start from the files it stored, so
the warehouse never knows more than the archive.  A run in which most boards failed
is copied and built all the same: its failed fetches close no posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtrail.plans.crawl import run_crawl
from jobtrail.plans.warehouse import Warehouse
from jobtrail.sources import raw_archive
from jobtrail.sources.sync import sync_archive


def archive_tables(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """The snapshots and the run log of a raw archive, as a build takes them."""
    log = raw_archive.trusted_log(raw_archive.read_run_log(spark, root), raw_archive.read_set_aside(spark, root))
    return raw_archive.read_snapshots(spark, root), log


def run_cycle(warehouse: Warehouse, seeds: DataFrame, url_template: str, archive: str, copy: str,
              copy_results: str, as_of=None, **crawl) -> DataFrame:
    """Run one day and return the crawl's summary.  ``crawl`` takes the options of
    :func:`~jobtrail.plans.crawl.run_crawl`; the outcome of each copied file is
    stored under ``copy_results``."""
    spark = warehouse.spark
    summary = run_crawl(spark, seeds, url_template, archive, **crawl)
    sync_archive(spark, archive, copy, copy_results)
    warehouse.advance(*archive_tables(spark, archive), as_of=as_of)
    return summary
