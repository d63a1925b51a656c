"""Sums of matrices over all rows of a table of vectors, added up on the workers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_AT_ONCE = 4096


def blocks(column: pa.Array) -> Iterator[np.ndarray]:
    """The vectors of a batch, all of one length, as matrices of a bounded number of rows."""
    if len(column):
        rows = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
        yield from (rows[low:low + ROWS_AT_ONCE] for low in range(0, len(rows), ROWS_AT_ONCE))


def total(vectors: DataFrame, column: str, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """Sum of ``part`` over all rows as a flat array; empty without rows.

    ``part`` turns a matrix of some rows into their sum.  Each task adds up its own rows, and Spark adds the tasks'
    sums place by place, so what reaches the driver does not grow with the table.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            for rows in blocks(batch.column(0)):
                held = part(rows) if held is None else held + part(rows)
        if held is not None:
            yield pa.record_batch([pa.array(np.arange(held.size, dtype=np.int32)), pa.array(held.ravel())], names=["place", "total"])

    sums = vectors.select(column).mapInArrow(run, f"place int, total {kind}").groupBy("place").agg(F.sum("total").alias("total"))
    return np.array([row.total for row in sorted(sums.collect())])
