"""Rows that are repeated as a whole are kept once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobtrail.operators import copies
from tests.compare import spark_rows


@pytest.mark.parametrize("limit", [0, 200_000])
def test_only_whole_copies_go(spark, monkeypatch, limit):
    monkeypatch.setattr(copies, "BROADCAST_KEYS", limit)
    rows = [(1, "a", 1), (1, "a", 1), (1, "a", 2), (2, None, 1), (2, None, 1), (None, "b", None), (None, "b", None), (3, "c", 1)]
    frame = spark.createDataFrame(rows, "k int, t string, n int")
    assert sorted(spark_rows(copies.without_copies(frame, F.col("k"), F.col("t"))).elements(), key=str) == sorted(set(rows), key=str)
