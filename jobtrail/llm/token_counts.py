"""Token counts of documents in flat token files without an index.

A token file is nothing but token ids of fixed width, with a separator id at
each document's end.  Every block of a file is searched for separators by
itself; a document that reaches over blocks is put together by a prefix scan
over one small row for each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 1 << 20


def count_tokens(spark: SparkSession, folder: str, *, separator: int, kind: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row for each document in the files of a folder: ``file``, ``first``
    (the position of its first token in the file) and ``n_tokens``.

    ``kind`` is the ids' numpy type.  Documents don't reach over files: the
    last one may lack its separator.  Two separators in a row hold an empty
    document; an empty file holds none.  A file whose size isn't a whole number
    of ids is damaged and fails the job.  Only the list of files comes from Spark;
    blocks are spread over all tasks, and each reads its own part of the file.
    """
    width = np.dtype(kind).itemsize
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    starts = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(block_tokens * width).cast("bigint")))
    parts = files.select("path", "length", starts.alias("start")).repartition(F.col("path"), F.col("start"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, length, start in zip(*(column.to_pylist() for column in batch.columns)):
                if length % width:
                    raise ValueError(f"{path} has {length} bytes, no whole number of {width}-byte ids")
                system, name = fs.FileSystem.from_uri(quote(path, safe=":/"))
                with system.open_input_file(name) as file:
                    block = np.frombuffer(file.read_at(min(block_tokens * width, length - start), start), kind)
                first = start // width
                ends = first + np.flatnonzero(block == separator)
                last = first + len(block)
                if last == length // width and (not len(ends) or ends[-1] != last - 1):
                    ends = np.append(ends, last)  # as if a separator followed
                yield pa.RecordBatch.from_arrays([pa.array([path]), pa.array([first]), pa.array([ends], pa.list_(pa.int64()))], ["file", "block", "ends"])

    blocks = parts.mapInArrow(search, "file string, block bigint, ends array<bigint>")
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.withColumn("carried", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(-1)))
    ends = stitched.select("file", F.explode(F.arrays_zip(F.concat(F.array("carried"), F.slice("ends", 1, F.greatest(F.size("ends") - 1, F.lit(0)))).alias("before"), F.col("ends").alias("end"))).alias("x")).where("x.end IS NOT NULL")
    return ends.select("file", (F.col("x.before") + 1).alias("first"), (F.col("x.end") - F.col("x.before") - 1).alias("n_tokens"))
