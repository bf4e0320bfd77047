"""Whole groups of rows, many at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def by_key(frame: DataFrame, key: str, schema: str | StructType, compute: Callable[[pa.Table], Iterable[pa.RecordBatch]]) -> DataFrame:
    """Call ``compute`` on tables that hold every row of each of their keys.

    The first column is the integer ``key``, never null, and rows come in its
    order.  A table has about as many rows as an Arrow batch, so small groups
    share a call and its overhead.
    """
    rest = [c for c in frame.columns if c != key]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column(0).to_numpy()
            if held and held[-1].column(0)[-1].as_py() != keys[0]:
                yield from compute(pa.Table.from_batches(held))
                held = []
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield from compute(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from compute(pa.Table.from_batches(held))

    return frame.select(key, *rest).repartition(key).sortWithinPartitions(key).mapInArrow(run, schema)


def edges(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal keys begins, and the end of the last."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]]) if len(keys) else np.zeros(1, int)
