"""Command line: crawl boards, copy the archive, build the warehouse or write one report.

    python -m jobtrail crawl  --seeds FILE --url TEMPLATE --archive DIR
    python -m jobtrail sync   --archive DIR --remote DIR --results DIR
    python -m jobtrail build  --archive DIR --warehouse DIR [--json] [--since YYYY-MM-DD]
    python -m jobtrail cycle  --seeds FILE --url TEMPLATE --archive DIR --remote DIR --results DIR --warehouse DIR
    python -m jobtrail backfill --archive DIR --warehouse DIR [--json] --date YYYY-MM-DD ...
    python -m jobtrail replay --archive DIR --warehouse DIR [--json]
    python -m jobtrail report NAME --archive DIR --out DIR

``cycle`` is one day's ``crawl``, ``sync`` and ``build``; ``backfill`` loads snapshots
that arrived late.  ``crawl``, ``sync`` and ``cycle`` work on the raw JSON archive, which
the others read with ``--json``.  Otherwise ``--archive`` is a folder with the
crawler's tables as Parquet (``board_snapshots.parquet``, ``run_log.parquet``
...).  ``crawl`` and ``cycle`` exit with 1 when most boards failed.  The Spark session comes
from the environment (``spark-submit`` settings or defaults).
"""

from __future__ import annotations

import argparse
import datetime as _dt
import sys

from pyspark.sql import SparkSession

from jobtrail.plans import crawl_jobs, report_jobs, warehouse_jobs
from jobtrail.plans.crawl import run_crawl
from jobtrail.plans.cycle import archive_tables, run_cycle
from jobtrail.plans.warehouse import CHECK_REPORT, Warehouse
from jobtrail.sources import raw_archive, tables
from jobtrail.sources.sync import sync_archive
from jobtrail.streaming import jobs as streaming_jobs

JOB_MODULES = (warehouse_jobs, crawl_jobs, report_jobs, streaming_jobs)


def find_report(name: str):
    for module in JOB_MODULES:
        job = getattr(module, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown report: {name}")


def report_failures(wh: Warehouse) -> None:
    """Print the data checks that the last build failed."""
    for row in wh.read(CHECK_REPORT).where("failures > 0").collect():
        print(f"check failed: {row['model']} {row['check']}({row['columns']}): {row['failures']}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="jobtrail", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    crawl = sub.add_parser("crawl", help="fetch every verified board into the raw archive")
    sync = sub.add_parser("sync", help="copy raw files that the remote archive lacks")
    cycle = sub.add_parser("cycle", help="crawl, copy the archive and advance the warehouse")
    for fetches in (crawl, cycle):
        fetches.add_argument("--seeds", required=True, help="JSON seed list")
        fetches.add_argument("--url", required=True, help="board address with {slug} in it")
    for copies in (sync, cycle):
        copies.add_argument("--remote", required=True)
        copies.add_argument("--results", required=True, help="where each copy's outcome is written")
    for command in (crawl, sync, cycle):
        command.add_argument("--archive", required=True)
    cycle.add_argument("--warehouse", required=True)
    build = sub.add_parser("build", help="advance the warehouse from its high-water marks")
    build.add_argument("--archive", required=True)
    build.add_argument("--warehouse", required=True)
    build.add_argument("--since", type=_dt.date.fromisoformat)
    replay = sub.add_parser("replay", help="build the warehouse one snapshot date at a time")
    replay.add_argument("--archive", required=True)
    replay.add_argument("--warehouse", required=True)
    backfill = sub.add_parser("backfill", help="load snapshots that arrived for past dates")
    backfill.add_argument("--archive", required=True)
    backfill.add_argument("--warehouse", required=True)
    backfill.add_argument("--date", required=True, nargs="+", type=_dt.date.fromisoformat)
    for reads_archive in (build, replay, backfill):
        reads_archive.add_argument("--json", action="store_true", help="the archive holds raw JSON files")
    report = sub.add_parser("report", help="write one report as Parquet")
    report.add_argument("name")
    report.add_argument("--archive", required=True)
    report.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"jobtrail-{args.command}").getOrCreate()
    if args.command == "crawl":
        seeds = raw_archive.read_seed_list(spark, args.seeds)
        summary = run_crawl(spark, seeds, args.url, args.archive).first()
        print(f"{summary['failed_companies']} of {summary['logged_companies']} boards failed")
        return int(summary["run_failed"])
    if args.command == "sync":
        summary = sync_archive(spark, args.archive, args.remote, args.results).first()
        print(f"{summary['to_upload']} files copied, {summary['to_skip']} there already")
        return 0
    if args.command == "cycle":
        wh = Warehouse(spark, args.warehouse)
        summary = run_cycle(wh, raw_archive.read_seed_list(spark, args.seeds), args.url, args.archive, args.remote, args.results).first()
        print(f"{summary['failed_companies']} of {summary['logged_companies']} boards failed")
        report_failures(wh)
        return int(summary["run_failed"])
    if args.command in ("build", "replay", "backfill"):
        wh = Warehouse(spark, args.warehouse)
        if args.json:
            snapshots, raw_log = archive_tables(spark, args.archive)
        else:
            snapshots = tables.board_snapshots(spark, args.archive)
            raw_log = tables.run_log(spark, args.archive)
        if args.command == "build":
            wh.advance(snapshots, raw_log, since=args.since)
        elif args.command == "backfill":
            wh.backfill(snapshots, raw_log, args.date)
        else:
            wh.daily_replay(snapshots, raw_log)
        report_failures(wh)
        return 0
    find_report(args.name)(spark, args.archive).write.mode("overwrite").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
