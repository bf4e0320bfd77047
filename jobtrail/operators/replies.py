"""What the boards' replies themselves tell: replies that were empty by mistake,
and fields that the declared schema doesn't know."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobtrail.functions import parse_instant


def reply_object(body: str) -> dict:
    """The JSON object that a board replied with; anything else is an error."""
    def refuse(constant: str):
        raise ValueError(f"{constant} is no JSON")

    reply = json.loads(body, parse_constant=refuse)
    if not isinstance(reply, dict):
        raise ValueError(f"the reply is no JSON object but {type(reply).__name__}")
    return reply


def false_empty_replies(snapshots: DataFrame) -> DataFrame:
    """Spells of empty replies between two replies of a board that share postings.

    Each such spell counts as the closure of the whole board, although its old
    postings return.  Spells at either end of the history have no reply to compare
    with and are left out.
    """
    ids = F.array_distinct(F.filter(F.transform("data.jobs", lambda j: j["id"]), lambda i: i.isNotNull()))
    # Rows of one reply are copies of each other.
    replies = snapshots.groupBy("run_id", "company").agg(
        F.min(parse_instant("extracted_at")).alias("at"),
        F.max(F.coalesce(F.size("data.jobs") > 0, F.lit(False))).alias("filled"))
    # One light row for each reply; a board has as many as there were runs.
    by_time = Window.partitionBy("company").orderBy("at", "run_id")
    told = F.when(F.col("filled"), F.col("run_id"))
    placed = replies.select(
        "company", "run_id", "at", "filled",
        F.last(told, ignorenulls=True).over(by_time).alias("run_before"),
        F.first(told, ignorenulls=True).over(by_time.rowsBetween(0, Window.unboundedFollowing)).alias("run_after"))
    spells = placed.where(~F.col("filled")).dropna(subset=["run_before", "run_after"]).groupBy("company", "run_before", "run_after").agg(
        F.min(F.struct("at", "run_id")).alias("first"), F.max("at").alias("last_at"), F.count(F.lit(1)).alias("replies"))

    ends = spells.select("company", F.explode(F.array("run_before", "run_after")).alias("run_id")).distinct()
    lists = snapshots.select("run_id", "company", ids.alias("ids")).join(ends, ["run_id", "company"], "left_semi").dropDuplicates(["run_id", "company"])
    compared = (spells.join(lists.select("company", F.col("run_id").alias("run_before"), F.col("ids").alias("before")), ["company", "run_before"])
                .join(lists.select("company", F.col("run_id").alias("run_after"), F.col("ids").alias("after")), ["company", "run_after"]))
    return compared.select(
        "company", F.col("first.run_id").alias("first_run_id"), F.col("first.at").alias("first_at"), "last_at", "replies",
        F.size("before").cast("long").alias("postings_before"),
        F.size(F.array_intersect("before", "after")).cast("long").alias("postings_back")).where("postings_back > 0")


def schema_paths(kind: T.DataType, path: str = "") -> Iterator[str]:
    """Every field and list element of a type, such as ``jobs[].location.name``."""
    if isinstance(kind, T.StructType):
        for field in kind:
            name = f"{path}.{field.name}" if path else field.name
            yield name
            yield from schema_paths(field.dataType, name)
    elif isinstance(kind, T.ArrayType):
        yield f"{path}[]"
        yield from schema_paths(kind.elementType, f"{path}[]")


def _value_types(reply: dict) -> Counter:
    """How many values of which JSON type the reply has at each path."""
    found: Counter = Counter()
    names = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}
    left: list[tuple[str, object]] = [("", reply)]
    while left:
        path, value = left.pop()
        if path:
            found[path, names.get(type(value), "number")] += 1
        if isinstance(value, dict):
            left += ((f"{path}.{k}" if path else k, v) for k, v in value.items())
        elif isinstance(value, list):
            left += ((f"{path}[]", v) for v in value)
    return found


def schema_drift(replies: DataFrame, declared: T.StructType) -> DataFrame:
    """Every path and JSON type found in the boards' replies (slug, status, body),
    with the boards and values that have it, and whether ``declared`` has the path.

    Only answers with status 200 and one JSON object count.  No schema is assumed,
    so fields that no build has read yet show up too.
    """
    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for slug, body in zip(batch["slug"], batch["body"]):
                try:
                    found = _value_types(reply_object(body))
                except (ValueError, RecursionError):
                    continue
                yield pd.DataFrame([(slug, *key, n) for key, n in found.items()], columns=["slug", "path", "json_type", "n"])

    answers = replies.where("status = 200 AND body IS NOT NULL").select("slug", "body")
    found = answers.mapInPandas(walk, "slug string, path string, json_type string, n bigint")
    per_board = found.groupBy("path", "json_type", "slug").agg(F.sum("n").alias("n"))
    return per_board.groupBy("path", "json_type").agg(
        F.count(F.lit(1)).alias("boards"), F.sum("n").alias("occurrences")).withColumn(
            "declared", F.col("path").isin(list(schema_paths(declared))))
