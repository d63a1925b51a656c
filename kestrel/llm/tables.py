"""Helpers shared by the corpus operators: stored intermediate tables and document columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import stored


__all__ = ["bounded_sample", "likely_rows", "stored", "text_rows"]


def text_rows(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Just ``doc_id`` and ``text``, whatever the columns are called and whatever stands beside them."""
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))


#: Bits of the membership table of ``likely_rows``; as packed rows it takes 4 MB at any scale.
MEMBER_BITS = 1 << 24


def likely_rows(frame: DataFrame, wanted: DataFrame, column: str) -> DataFrame:
    """Rows of ``frame`` whose ``column`` may occur in ``wanted``: a join's large side before its shuffle.

    A broadcast bit table of fixed size tells most others apart.  Rows it lets through by chance fall out
    in the join that must follow.
    """
    place = F.pmod(F.xxhash64(column), F.lit(MEMBER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    word = F.floor(place / 64).cast("int")
    members = F.broadcast(wanted.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")))
    named = frame.select(F.struct("*").alias("row"), word.alias("own_word"), bit.alias("own_bit"))
    return (named.join(members, F.col("own_word") == F.col("word"))
            .filter(F.col("bits").bitwiseAND(F.col("own_bit")) != 0).select("row.*"))


def bounded_sample(frame: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """At most ``rows`` rows of each value of ``group``, chosen by a hash of ``key``.

    Few values are expected.  Their counts first thin the rows to about four times the sample,
    so the tasks that rank it read no more however large the table is.
    """
    counts = frame.groupBy(group).agg(F.count("*").alias("_count"))
    draw = F.pmod(F.xxhash64(key), F.lit(1 << 40)) / (1 << 40)
    order = Window.partitionBy(group).orderBy("_draw", key)
    return (frame.withColumn("_draw", draw).join(F.broadcast(counts), group)
            .filter(F.col("_draw") * F.col("_count") < 4 * rows)
            .withColumn("_rank", F.row_number().over(order)).filter(F.col("_rank") <= rows)
            .select(*frame.columns))
