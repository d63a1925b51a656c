"""Chronological train/test split of every zone series.

The last ``floor(n * fraction)`` rows of a series of ``n`` rows (computed in double
precision, as ``int(n * fraction)``) are held out.  Rows that carry positions from
:func:`kestrel.operators.series.with_position` are labelled by them.  Without positions,
counts per bucket of time find the one bucket of each series that holds the cut, and only
that bucket is sorted.  No series is gathered into one task and nothing is counted on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.operators.series import POSITION, SERIES_SIZE


def train_rows(size: Column, test_fraction: float) -> Column:
    """Rows of a series of ``size`` rows that are not held out."""
    if not 0 <= test_fraction < 1:
        raise ValueError("test_fraction must be in [0, 1)")
    return size - F.floor(size.cast("double") * F.lit(float(test_fraction)))


def split_label(test_fraction: float = 0.1, position: str = POSITION,
                size: str = SERIES_SIZE):
    """'test' for the last ``floor(size * test_fraction)`` positions of a series, else 'train'."""
    return F.when(F.col(position) >= train_rows(F.col(size), test_fraction), F.lit("test")).otherwise(F.lit("train"))


def label_split(positioned: DataFrame, test_fraction: float = 0.1) -> DataFrame:
    """Add ``split`` ('train' or 'test') to rows that carry a position and series size."""
    return positioned.withColumn("split", split_label(test_fraction))


def split_series(rows: DataFrame, keys: Sequence[str], order: Sequence[Column], bucket: Column,
                 test_fraction: float = 0.1) -> DataFrame:
    """Add ``split`` to rows without positions, sorting only the bucket of each series in which the cut falls.

    ``bucket`` must be a non-decreasing function of ``order``, as for positions.  Of rows that tie at the cut, any may be
    held out, but as many as the fraction asks for.
    """
    series = Window.partitionBy(*keys)
    before = series.orderBy(F.col("_bucket").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = rows.withColumn("_bucket", bucket)
    counts = bucketed.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    taken = train_rows(F.sum("_rows").over(series), test_fraction) - F.coalesce(F.sum("_rows").over(before), F.lit(0))
    cuts = counts.select(*[F.col(c).alias(f"_of_{c}") for c in (*keys, "_bucket")],
                         F.greatest(F.lit(0), F.least("_rows", taken)).alias("_train"), "_rows")

    def beside(found: DataFrame) -> DataFrame:
        # hashing the counts joins them without sorting the rows
        same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in (*keys, "_bucket")]
        return bucketed.join(found.hint("shuffle_hash"), same)

    place = F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order))
    whole = beside(cuts.where("_train in (0, _rows)")).withColumn("_place", F.lit(1))
    parted = beside(cuts.where("_train not in (0, _rows)")).withColumn("_place", place)
    label = F.when(F.col("_place") <= F.col("_train"), "train").otherwise("test")
    return whole.unionByName(parted).select(*rows.columns, label.alias("split"))


def remainder_distinct(kept: DataFrame, train: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows of ``kept`` that never occur in ``train``; nulls compare equal (EXCEPT DISTINCT)."""
    return kept.select(*columns).subtract(train.select(*columns))
