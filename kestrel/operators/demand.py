"""Demand reports: typing, quarantine and the aggregate reports over them.

Input is the raw report table (``zone_id``, ``datetime`` text, ``num_orders``,
``received_at``).  :func:`typed_reports` keeps the rows whose time text parses and
every report below works on that typed frame.  Repeated and late reports count
each time unless a report says otherwise.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.calendar import (
    day_start, hour_start, iso_weekday, month_start, seconds_between,
)
from kestrel.functions.parsing import is_valid_timestamp, parse_timestamp
from kestrel.operators.series import with_position

# A demand series: one zone, by time, then by count with nulls first.
SERIES_KEY = ["zone_id"]
def series_order() -> list:
    return [F.col("datetime").asc(), F.col("num_orders").asc_nulls_first()]


def typed_reports(raw: DataFrame) -> DataFrame:
    """Rows whose datetime text parses, with ``datetime`` as wall-clock ``timestamp_ntz``."""
    parsed = parse_timestamp(F.col("datetime"))
    out = raw.select(*[parsed.alias("datetime") if c == "datetime" else F.col(c)
                       for c in raw.columns])
    return out.where(F.col("datetime").isNotNull())


def quarantined_reports(raw: DataFrame) -> DataFrame:
    """Rows whose datetime is null or not a valid 'yyyy-MM-dd HH:mm:ss' time, text unchanged."""
    return raw.where(~is_valid_timestamp(F.col("datetime")))


def with_series_position(typed: DataFrame, size_col: str | None = "_series_size",
                         bucket: Callable[[str], Column] = hour_start) -> DataFrame:
    """Dense position of every typed report within its zone series (see ``series``).

    One task sorts the reports that a zone has in one ``bucket`` of time; a busier
    zone needs a finer one, and the positions stay the same.
    """
    return with_position(
        typed, SERIES_KEY, series_order(), bucket("datetime"), size_col=size_col
    )


def _total(col: str = "num_orders"):
    # sum of ints is bigint; null when every value is null
    return F.sum(F.col(col).cast("long"))


# ---------------------------------------------------------------- all zones


def daily_totals(typed: DataFrame) -> DataFrame:
    """Orders per calendar day over all zones, by day."""
    return (typed.groupBy(day_start("datetime").alias("day"))
            .agg(_total().alias("total_orders")))


def hourly_profile(typed: DataFrame) -> DataFrame:
    """Mean orders per report for each hour of day."""
    return (typed.groupBy(F.hour("datetime").alias("hour_of_day"))
            .agg(F.avg("num_orders").alias("avg_orders")))


def monthly_totals(typed: DataFrame) -> DataFrame:
    """Orders per calendar month; the key is the month's first day at midnight."""
    return (typed.groupBy(month_start("datetime").alias("month"))
            .agg(_total().alias("total_orders")))


def weekday_profile(typed: DataFrame) -> DataFrame:
    """Mean orders per report for each weekday, Monday 1 to Sunday 7."""
    return (typed.groupBy(iso_weekday("datetime").alias("day_of_week"))
            .agg(F.avg("num_orders").alias("avg_orders")))


def weekday_hour_profile(typed: DataFrame) -> DataFrame:
    """Mean orders per report for each weekday and hour: at most 168 rows."""
    return (typed.groupBy(iso_weekday("datetime").alias("day_of_week"),
                          F.hour("datetime").alias("hour_of_day"))
            .agg(F.avg("num_orders").alias("avg_orders")))


def daily_change(typed: DataFrame) -> DataFrame:
    """Daily totals with the change from the previous day that has data.

    The window runs over the daily table, one row per calendar day, whose size is
    bounded by the covered time span rather than by the data volume.
    """
    daily = daily_totals(typed)
    w = Window.orderBy("day")
    return daily.withColumn(
        "diff_with_prev_day", F.col("total_orders") - F.lag("total_orders").over(w)
    )


def peak_days(typed: DataFrame, factor: float = 1.5) -> DataFrame:
    """Days whose total is strictly above ``factor`` times the mean daily total, largest first.

    The mean is a scalar subquery over the daily table, so no join is planned.
    """
    daily = daily_totals(typed)
    mean_total = daily.select(F.avg("total_orders")).scalar()
    return (daily.where(F.col("total_orders") > F.lit(factor) * mean_total)
            .orderBy(F.col("total_orders").desc(), F.col("day")))


def last_day_rows(typed: DataFrame, hours: int = 24) -> DataFrame:
    """Reports strictly later than the latest report time minus ``hours``, in time order."""
    latest = typed.select(F.max("datetime")).scalar()
    bound = latest - F.make_dt_interval(hours=F.lit(hours))
    return (typed.where(F.col("datetime") > bound)
            .select("datetime", "num_orders")
            .orderBy("datetime", F.col("num_orders").asc_nulls_last()))


def top_ranked_rows(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reports with most orders (ties by earlier time) and their rank.

    The top ``k`` is taken first (a per-partition top-k, then one merge of at most
    ``k`` rows per partition); ranks computed on those rows equal ranks over all
    rows because every larger value is among them.
    """
    top = (typed.select("datetime", "num_orders")
           .orderBy(F.col("num_orders").desc_nulls_last(), F.col("datetime").asc())
           .limit(k))
    w = Window.orderBy(F.col("num_orders").desc_nulls_last())
    return (top.withColumn("rank", F.rank().over(w).cast("int"))
            .orderBy("rank", "datetime"))


# ---------------------------------------------------------------- per zone


def zone_daily_totals(typed: DataFrame) -> DataFrame:
    """Orders and report count per zone and calendar day."""
    return (typed.groupBy("zone_id", day_start("datetime").alias("day"))
            .agg(_total().alias("total_orders"), F.count(F.lit(1)).alias("reports")))


def zone_hourly_totals(typed: DataFrame) -> DataFrame:
    """Each zone resampled to clock hours: order total and report count; empty hours absent."""
    return (typed.groupBy("zone_id", hour_start("datetime").alias("hour"))
            .agg(_total().alias("total_orders"), F.count(F.lit(1)).alias("reports")))


def zone_weekday_hour_profile(typed: DataFrame) -> DataFrame:
    """Mean orders per report for each zone, weekday (Monday 1) and hour."""
    return (typed.groupBy("zone_id", iso_weekday("datetime").alias("day_of_week"),
                          F.hour("datetime").alias("hour_of_day"))
            .agg(F.avg("num_orders").alias("avg_orders")))


def zone_daily_change(typed: DataFrame) -> DataFrame:
    """Each zone's daily totals with the change from its previous day with data.

    The window is partitioned by zone over the daily table: one row per zone and
    day, so a partition is bounded by the time span.
    """
    daily = zone_daily_totals(typed).drop("reports")
    w = Window.partitionBy("zone_id").orderBy("day")
    return daily.withColumn(
        "diff_with_prev_day", F.col("total_orders") - F.lag("total_orders").over(w)
    )


def zone_peak_days(typed: DataFrame, factor: float = 1.5) -> DataFrame:
    """Zone days whose total is strictly above ``factor`` times the zone's mean daily total."""
    daily = zone_daily_totals(typed).drop("reports")
    w = Window.partitionBy("zone_id")
    return (daily.withColumn("threshold", F.lit(factor) * F.avg("total_orders").over(w))
            .where(F.col("total_orders") > F.col("threshold")))


def zone_last_day_rows(typed: DataFrame, hours: int = 24) -> DataFrame:
    """Each zone's reports strictly later than its own latest time minus ``hours``.

    The per-zone latest time is an aggregate (one row per zone) joined back on the
    zone; adaptive execution broadcasts it when it is small.
    """
    latest = typed.groupBy("zone_id").agg(F.max("datetime").alias("_latest"))
    bound = F.col("_latest") - F.make_dt_interval(hours=F.lit(hours))
    return (typed.join(latest, "zone_id")
            .where(F.col("datetime") > bound)
            .select("zone_id", "datetime", "num_orders"))


def zone_top_ranked(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest reports of every zone with ranks.

    ``row_number() <= k`` lets Spark keep only ``k`` rows per zone in each partition
    before the shuffle, so a busy zone moves at most ``k`` rows per partition.
    """
    ordered = Window.partitionBy("zone_id").orderBy(
        F.col("num_orders").desc(), F.col("datetime").asc())
    top = (typed.where(F.col("num_orders").isNotNull())
           .select("zone_id", "datetime", "num_orders")
           .withColumn("_rn", F.row_number().over(ordered))
           .where(F.col("_rn") <= k))
    by_value = Window.partitionBy("zone_id").orderBy(F.col("num_orders").desc())
    return top.withColumn("rank", F.rank().over(by_value).cast("int")).drop("_rn")


def zone_time_gaps(typed: DataFrame, max_gap_seconds: int = 3600) -> DataFrame:
    """Consecutive distinct report times of a zone more than ``max_gap_seconds`` apart."""
    from kestrel.operators.series import lookback_window

    times = typed.select("zone_id", "datetime").distinct()
    positioned = with_position(times, SERIES_KEY, [F.col("datetime")],
                               F.to_date("datetime"), size_col=None)

    def prev(frame, w):
        return frame.withColumn("gap_start", F.lag("datetime").over(w))

    paired = lookback_window(positioned, SERIES_KEY, 1, prev)
    return (paired.where(F.col("gap_start").isNotNull())
            .select("zone_id", "gap_start", F.col("datetime").alias("gap_end"),
                    seconds_between("gap_start", "datetime").alias("gap_seconds"))
            .where(F.col("gap_seconds") > max_gap_seconds))


def repeated_reports(typed: DataFrame) -> DataFrame:
    """(zone, interval) pairs reported twice or more and whether the reports disagree.

    One aggregation (partial per partition, so a busy pair never lands whole in one
    task): the count, the distinct counts with null as its own value, and the
    smallest and largest count among the rows with the latest ``received_at``,
    which tell whether those rows agree.
    """
    n = F.col("num_orders")
    latest_hi = F.max(F.struct(F.col("received_at").alias("at"),
                               n.isNotNull().alias("known"), n.alias("value")))
    latest_lo = F.max(F.struct(F.col("received_at").alias("at"),
                               n.isNull().alias("unknown"), (-n.cast("long")).alias("neg")))
    g = typed.groupBy("zone_id", "datetime").agg(
        F.count(F.lit(1)).alias("reports"),
        (F.count_distinct(n) + F.max(n.isNull().cast("long"))).alias("distinct_counts"),
        latest_hi.alias("_hi"),
        latest_lo.alias("_lo"),
    )
    hi = F.col("_hi.value")
    lo_is_null = F.col("_lo.unknown")
    lo = -F.col("_lo.neg")
    agree = (~lo_is_null) & hi.isNotNull() & (hi.cast("long") == lo)
    return (g.where(F.col("reports") >= 2)
            .select("zone_id", "datetime", "reports", "distinct_counts",
                    F.when(agree, hi).alias("last_num_orders")))


def latest_reports(typed: DataFrame) -> DataFrame:
    """Per (zone, interval) the most recently received report; ties take the larger count.

    ``max(struct(received_at, num_orders))`` orders by arrival then count with nulls
    lowest, and merges partially like any other aggregate.
    """
    g = typed.groupBy("zone_id", "datetime").agg(
        F.max(F.struct("received_at", "num_orders")).alias("_latest"),
        F.count(F.lit(1)).alias("reports"),
    )
    return g.select("zone_id", "datetime", F.col("_latest.num_orders").alias("num_orders"),
                    F.col("_latest.received_at").alias("received_at"), "reports")


def zone_summary(raw: DataFrame, late_seconds: int = 7200) -> DataFrame:
    """Per-zone health of the feed: volume, bad times, null counts, span, repeats, lateness."""
    ts = parse_timestamp(F.col("datetime"))
    valid = ts.isNotNull()
    late = valid & (F.col("received_at") > ts + F.make_dt_interval(secs=F.lit(late_seconds)))
    pair = F.struct(F.col("datetime"), F.col("num_orders"))
    return raw.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~valid).cast("long").alias("bad_times"),
        F.count_if(F.col("num_orders").isNull()).cast("long").alias("null_counts"),
        F.min(ts).alias("first_time"),
        F.max(ts).alias("last_time"),
        (F.count(F.lit(1)) - F.count_distinct(pair)).alias("repeated"),
        F.count_if(F.coalesce(late, F.lit(False))).cast("long").alias("late"),
    )


def late_reports(typed: DataFrame, late_seconds: int = 7200) -> DataFrame:
    """Reports received strictly more than ``late_seconds`` after their interval start."""
    bound = F.col("datetime") + F.make_dt_interval(secs=F.lit(late_seconds))
    return (typed.where(F.col("received_at") > bound)
            .select("zone_id", "datetime", "num_orders", "received_at",
                    seconds_between("datetime", "received_at").alias("lateness_seconds")))
