"""Forecasts of several steps ahead, each one feeding the next.

A zone's series is reduced to its last few counts, its last time and its usual interval,
one row per zone, in a single aggregation.  The stored forest then forecasts step by
step for a whole Arrow batch of zones at once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.calendar import day_start, seconds_between, sunday_weekday
from kestrel.functions.forest import FlatForest, Forest
from kestrel.operators.demand import SERIES_KEY, with_series_position
from kestrel.operators.features import CALENDAR_FEATURES, lag_names
from kestrel.operators.series import POSITION, SERIES_SIZE, lookback_window


def series_ends(reports: DataFrame, length: int) -> DataFrame:
    """How each zone's series ends: ``last`` time, ``interval`` in seconds and ``history``.

    ``reports`` has one row per zone and time.  The interval is the lower median of the gaps between
    neighbours, taken from the counts of each distinct gap.  ``history`` holds the last ``length`` counts in order,
    nulls as 0.  Zones with one report have no interval and are left out.
    """
    def gaps(frame: DataFrame, w) -> DataFrame:
        return frame.withColumn("gap", seconds_between(F.lag("datetime").over(w), F.col("datetime")))

    rows = lookback_window(with_series_position(reports), SERIES_KEY, 1, gaps)
    recent = F.when(F.col(POSITION) >= F.col(SERIES_SIZE) - length,
                    F.struct(POSITION, F.coalesce("num_orders", F.lit(0)).cast("double").alias("orders")))
    counts = rows.groupBy("zone_id", "gap").agg(
        F.count("gap").alias("n"), F.max("datetime").alias("last"), F.collect_list(recent).alias("recent"))
    zone = Window.partitionBy("zone_id")
    usual = 2 * F.sum("n").over(zone.orderBy("gap")) >= F.sum("n").over(zone)
    return (counts.withColumn("usual", F.when(usual, F.col("gap")))
            .groupBy("zone_id").agg(F.max("last").alias("last"), F.min("usual").alias("interval"),
                                    F.array_sort(F.flatten(F.collect_list("recent"))).alias("recent"))
            .where(F.col("interval").isNotNull())
            .select("zone_id", "last", "interval", F.col("recent.orders").alias("history")))


def _running_medians(table: pa.Table) -> pa.Table:
    """One zone's usual interval before each day, from its counts of gaps per day."""
    order = np.argsort(table["day"].to_numpy(), kind="stable")
    table = table.take(pa.array(order))
    gaps, place = np.unique(table["gap"].to_numpy(), return_inverse=True)
    days, starts = np.unique(table["day"].to_numpy(), return_index=True)
    numbers, counts, found = table["n"].to_numpy(), np.zeros(len(gaps), np.int64), []
    for low, high in zip(starts, [*starts[1:], len(order)]):
        upto = np.cumsum(counts)
        found.append(int(gaps[np.searchsorted(2 * upto, upto[-1])]) if upto[-1] else None)
        np.add.at(counts, place[low:high], numbers[low:high])
    return pa.table({"zone_id": table["zone_id"].take(pa.array(starts)), "day": pa.array(days, pa.timestamp("us")),
                     "interval": pa.array(found, pa.int64())})


def series_before_days(reports: DataFrame, length: int) -> DataFrame:
    """How each zone's series ended before each of its days, as :func:`series_ends` would see it then.

    One row per zone and ``day`` with a report and at least two reports before it.  Counts of each gap per day
    give the intervals: one task takes those of a zone, which the time span bounds.
    """
    def earlier(frame: DataFrame, w) -> DataFrame:
        orders = F.coalesce("num_orders", F.lit(0)).cast("double")
        return frame.withColumns({"last": F.lag("datetime").over(w),
                                  "history": F.collect_list(orders).over(w.rowsBetween(-length, -1))})

    rows = (lookback_window(with_series_position(reports), SERIES_KEY, length, earlier)
            .select("zone_id", day_start("datetime").alias("day"), "last", "history",
                    F.coalesce(seconds_between("last", "datetime"), F.lit(0)).alias("gap")))
    # a series' first row has no gap but needs its day
    gaps = rows.groupBy("zone_id", "day", "gap").agg(F.count("last").alias("n"))
    intervals = gaps.groupBy("zone_id").applyInArrow(_running_medians, "zone_id long, day timestamp_ntz, interval long")
    return (rows.where((F.size("history") >= 2) & (F.col("last") < F.col("day")))
            .join(intervals, ["zone_id", "day"]).select("zone_id", "day", "last", "interval", "history"))


def _step_predictions(forest: Forest, lags: int, window: int, history: Column, calendar: list[Column]) -> Column:
    flat = FlatForest(forest, forest.features)

    def predict(past: pa.Array, *parts: pa.Array) -> pa.Array:
        zones = len(past)
        dates = [p.flatten().to_numpy(zero_copy_only=False).reshape(zones, -1) for p in parts]
        steps = dates[0].shape[1] if zones else 0
        sizes = past.value_lengths().to_numpy(zero_copy_only=False)
        known = np.full((zones, lags + steps), np.nan)
        known[:, :lags][np.arange(lags) >= lags - sizes[:, None]] = past.flatten().to_numpy(zero_copy_only=False)
        for step in range(steps):
            before = known[:, step:step + lags]
            near = before[:, -window:]
            values = dict(zip(CALENDAR_FEATURES, (d[:, step] for d in dates)))
            values |= dict(zip(lag_names(lags), np.nan_to_num(before[:, ::-1]).T))
            values["rolling_mean"] = np.nansum(near, axis=1) / np.maximum((~np.isnan(near)).sum(axis=1), 1)
            known[:, lags + step] = flat.predict(np.stack([values[f] for f in forest.features]).astype(float))
        found = known[:, lags:]
        found[np.cumsum(np.isnan(found), axis=1) > 0] = np.nan
        ends = np.arange(zones + 1, dtype=np.int32) * steps
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found.ravel(), from_pandas=True))

    return F.arrow_udf(predict, "array<double>")(history, *calendar)


def _forecast(ends: DataFrame, keys: list[str], forest: Forest, steps: int, lags: int, window: int) -> DataFrame:
    ends = ends.withColumn("at", F.transform(
        F.sequence(F.lit(1), F.lit(steps)), lambda i: F.col("last") + F.make_dt_interval(secs=F.col("interval") * i)))
    calendar = [F.transform("at", part) for part in (F.month, F.dayofmonth, sunday_weekday)]
    predicted = ends.withColumn("prediction", _step_predictions(forest, lags, window, F.col("history"), calendar))
    return (predicted.select(*keys, F.posexplode(F.arrays_zip("at", "prediction")).alias("place", "found"))
            .select(*keys, (F.col("place") + 1).alias("step"), F.col("found.at").alias("datetime"), "found.prediction"))


def forecast_ahead(reports: DataFrame, forest: Forest, steps: int = 24, lags: int = 5, window: int = 3) -> DataFrame:
    """Forecast the next ``steps`` reports of every zone: ``zone_id``, ``step``, ``datetime``, ``prediction``.

    Earlier forecasts are the latest counts of later steps.  Once the forest has no answer, the zone's
    predictions are null from there on.
    """
    return _forecast(series_ends(reports, lags), ["zone_id"], forest, steps, lags, window)


def horizon_errors(reports: DataFrame, forest: Forest, steps: int = 24, lags: int = 5, window: int = 3) -> DataFrame:
    """Errors of :func:`forecast_ahead` per step, replayed from the start of every past day of every zone.

    A forecast counts where a report of exactly its time tells the actual number.  ``naive_mae`` is the error of
    repeating the last number known when the day began.
    """
    ends = series_before_days(reports, lags).withColumn("naive", F.element_at("history", -1))
    actual = reports.select("zone_id", "datetime", F.coalesce("num_orders", F.lit(0)).alias("orders"))
    found = (_forecast(ends, ["zone_id", "naive"], forest, steps, lags, window).where("prediction is not null")
             .join(actual, ["zone_id", "datetime"]))
    error = F.col("prediction") - F.col("orders")
    return found.groupBy("step").agg(
        F.count(F.lit(1)).alias("forecasts"), F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("naive") - F.col("orders"))).alias("naive_mae"))
