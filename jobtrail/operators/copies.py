"""Repeated rows, found without moving all others."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The most repeated keys sent to every task, some 10 MB.
BROADCAST_KEYS = 200_000


def without_copies(frame: DataFrame, *keys: Column) -> DataFrame:
    """Each row once.  Only rows whose ``keys`` occur twice or more are compared as
    a whole; all others stay where they are."""
    names = [f"repeated_{i}" for i in range(len(keys))]
    counted = frame.groupBy(*(k.alias(n) for k, n in zip(keys, names))).count().where("count > 1").drop("count")
    repeated = F.broadcast(counted) if counted.count() <= BROADCAST_KEYS else counted
    same = reduce(lambda a, b: a & b, (k.eqNullSafe(F.col(n)) for k, n in zip(keys, names)))
    return frame.join(repeated, same, "left_anti").unionByName(frame.join(repeated, same, "left_semi").dropDuplicates())
