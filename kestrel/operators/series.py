"""Ordered series operations that stay parallel when one key holds most rows.

A window partitioned only by a series key sends a whole series to one task, and
an unpartitioned window sends the whole table to one task.  These operators
instead number the rows of each series with a dense position computed in
parallel, then evaluate look-back windows over fixed-size blocks of positions.

Position, in three steps:

1. Each row gets a *bucket*, a monotone function of its order key (for example
   its day).  Rows are counted per (key, bucket): a partial aggregate.
2. A running sum over that small count table gives each bucket's first position,
   and a total gives the series length.
3. The position is that offset plus the row number inside the (key, bucket).

Look-back windows then partition by (key, position div block) and copy the last
``lookback`` rows of every block into the next one, so every row sees the same
preceding rows as in one big window; the copies are dropped afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITION = "_pos"
SERIES_SIZE = "_series_size"
_BUCKET = "_bucket"
_BLOCK = "_block"
_COPY = "_copy"

DEFAULT_BLOCK_ROWS = 8192


def _as_list(x) -> list:
    return [x] if isinstance(x, (str, Column)) else list(x)


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    bucket: Column,
    position_col: str = POSITION,
    size_col: str | None = SERIES_SIZE,
) -> DataFrame:
    """Add the 0-based position of each row in its series and, optionally, the series size.

    ``keys`` name the series, ``order`` sorts rows inside it and ``bucket`` must be
    a non-decreasing function of ``order`` (coarser buckets mean fewer offsets,
    finer ones smaller sort groups).  Rows that tie on every order column get
    distinct positions in an arbitrary order.
    """
    keys = _as_list(keys)
    b = df.withColumn(_BUCKET, bucket)
    counts = b.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    by_key = Window.partitionBy(*keys)
    before = by_key.orderBy(F.col(_BUCKET).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys,
        _BUCKET,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(by_key).alias("_size"),
    )
    in_bucket = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    numbered = b.withColumn("_rn", F.row_number().over(in_bucket) - 1)
    cond = [numbered[k].eqNullSafe(offsets[k]) for k in keys + [_BUCKET]]
    joined = numbered.join(offsets, cond, "inner")
    out = joined.select(
        *[numbered[c] for c in numbered.columns if c not in (_BUCKET, "_rn")],
        (offsets["_offset"] + numbered["_rn"]).alias(position_col),
        *([offsets["_size"].alias(size_col)] if size_col else []),
    )
    return out


def lookback_window(
    df: DataFrame,
    keys: Sequence[str],
    lookback: int,
    compute: Callable[[DataFrame, Window], DataFrame],
    position_col: str = POSITION,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Evaluate window columns that read at most ``lookback`` preceding rows of a series.

    ``df`` must carry the dense position from :func:`with_position`.  ``compute``
    receives the blocked frame and a window ordered by position within a block and
    returns the frame with its new columns; any frame it uses must stay within
    ``lookback`` rows before the current one.
    """
    if lookback < 0 or block_rows < max(lookback, 1):
        raise ValueError("block_rows must be at least the lookback")
    keys = _as_list(keys)
    pos = F.col(position_col)
    block = F.floor(pos / F.lit(block_rows)).cast("long")
    is_tail = (pos % F.lit(block_rows)) >= F.lit(block_rows - lookback)
    shifts = F.when(is_tail & F.lit(lookback > 0), F.array(F.lit(0), F.lit(1))).otherwise(
        F.array(F.lit(0))
    )
    expanded = df.withColumn("_shift", F.explode(shifts)).withColumn(
        _BLOCK, block + F.col("_shift")
    ).withColumn(_COPY, F.col("_shift") == 1).drop("_shift")
    w = Window.partitionBy(*keys, _BLOCK).orderBy(pos)
    computed = compute(expanded, w)
    return computed.where(~F.col(_COPY)).drop(_BLOCK, _COPY)
