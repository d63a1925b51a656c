"""Keyed upserts for streaming results, on plain Parquet.

A stateful streaming aggregation in ``update`` mode emits, per micro-batch, the new values of
the keys that changed.  Each batch merges into a keyed table (:mod:`kestrel.sources.keyed`), ordered by its
number, so the table holds one row per key and replaying a batch after a restart changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.sources.keyed import create_table, merge_rows, read_merged


def upsert_writer(target: str, keys: list[str], rows: DataFrame) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function merging each micro-batch of the streamed ``rows`` by ``keys``.

    The table is made at once, so it can be read before the first batch.
    """
    create_table(rows.sparkSession, target, T.StructType([*rows.schema, T.StructField("batch_id", T.LongType())]), keys, ["batch_id"])

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_rows(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), target, keys, ["batch_id"])
    return write


def current_state(spark: SparkSession, target: str) -> DataFrame:
    """The latest row of every key."""
    return read_merged(spark, target).drop("batch_id")
