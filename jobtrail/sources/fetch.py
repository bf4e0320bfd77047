"""Fetching job boards: one GET per verified seed entry.

Fetches are spread over tasks with ``mapInPandas``; each task calls the
transport for its own boards.  A non-200 reply or any exception becomes that
board's error row and the other boards carry on.  Fetching is not
repeatable, so callers stage the fetched rows once (``crawl.run_crawl``
writes them before deriving anything else).
"""

from __future__ import annotations

import datetime as _dt
import json
import urllib.error
import urllib.request
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobtrail.operators.replies import reply_object
from jobtrail.operators.runs import verified_seeds

# Seconds a single board request may take.
REQUEST_TIMEOUT = 10.0

FETCH_SCHEMA = "slug string, url string, http_status int, payload string, error string, fetched_at timestamp"

# (url, timeout) -> (HTTP status, body text)
Transport = Callable[[str, float], tuple[int, str]]


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """Plain GET without authentication or paging."""
    request = urllib.request.Request(url, headers={"Accept": "application/json"})
    try:
        with urllib.request.urlopen(request, timeout=timeout) as reply:
            return getattr(reply, "status", 200) or 200, reply.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, ""


def one_line_object(body: str) -> str:
    """A reply's JSON object with all its fields on one line of ASCII.

    Any other reply, such as an HTML page, a list or a text cut short, is an
    error: taken for an empty board, it would close all its postings.
    """
    return json.dumps(reply_object(body), separators=(",", ":"))


def board_urls(seeds: DataFrame, url_template: str) -> DataFrame:
    """The URL of every verified seed entry; ``{slug}`` in the template is
    replaced by the slug as stored.  A slug listed twice is fetched twice."""
    return verified_seeds(seeds).select(
        "slug", F.replace(F.lit(url_template), F.lit("{slug}"), F.col("slug")).alias("url"))


def fetch_boards(seeds: DataFrame, url_template: str, transport: Transport = http_get,
                 timeout: float = REQUEST_TIMEOUT, tasks: int | None = None) -> DataFrame:
    """One fetch per verified board; see :func:`fetch_urls`."""
    return fetch_urls(board_urls(seeds, url_template), transport, timeout, tasks)


def fetch_urls(urls: DataFrame, transport: Transport = http_get,
               timeout: float = REQUEST_TIMEOUT, tasks: int | None = None) -> DataFrame:
    """One fetch per row of (slug, url): (slug, url, http_status, payload, error, fetched_at).

    ``payload`` is the reply's JSON object on one line.  Boards are dealt to
    ``tasks`` tasks, by default four for each core of the session, because
    fetches mostly wait.
    """
    tasks = tasks or 4 * urls.sparkSession.sparkContext.defaultParallelism
    urls = urls.repartition(tasks)

    def fetch_batches(batches):
        for batch in batches:
            rows = []
            for slug, url in zip(batch["slug"], batch["url"]):
                status, payload, error = None, None, None
                try:
                    status, body = transport(url, timeout)
                    if status == 200:
                        payload = one_line_object(body)
                    else:
                        error = f"HTTP {status}"
                except Exception as exc:
                    # A message may quote half a character from the reply.
                    error = f"{type(exc).__name__}: {exc}".encode(errors="replace").decode()
                rows.append((slug, url, status, payload, error,
                             _dt.datetime.now(_dt.timezone.utc)))
            yield pd.DataFrame(rows, columns=["slug", "url", "http_status", "payload", "error",
                                              "fetched_at"]).astype(
                                                  {"http_status": "Int32", "fetched_at": "datetime64[us, UTC]"})

    return urls.mapInPandas(fetch_batches, FETCH_SCHEMA)


def fetch_status(fetched: DataFrame) -> DataFrame:
    """Classify each fetch as the crawler logs it: ``failed`` with NULL count
    on error; ``ok_empty`` with 0 when the reply's jobs list is empty, NULL or
    missing; otherwise ``ok`` with the number of jobs."""
    jobs = F.get_json_object("payload", "$.jobs")
    count = F.when(jobs.isNull(), F.lit(0)).otherwise(
        F.coalesce(F.json_array_length(jobs), F.lit(0))).cast("long")
    failed = F.col("error").isNotNull()
    return fetched.select(
        "*",
        F.when(failed, F.lit("failed")).when(count == 0, F.lit("ok_empty"))
        .otherwise(F.lit("ok")).alias("status"),
        F.when(failed, F.lit(None).cast("long")).otherwise(count).alias("job_count"))
