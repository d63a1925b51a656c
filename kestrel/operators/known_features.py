"""Demand features as they were known when each interval began.

Reports arrive late and get corrected, so features computed afterwards hold numbers that a live forecaster never saw.
What a zone knows is a small state: its latest few report times, each with the last version received.  The known times
only grow in number, so one that drops out of the state never returns, and states of consecutive days chain:

1. each zone's day of arrivals is reduced to the latest few times, before the shuffle where possible;
2. one task per zone chains these day summaries, whose number the covered time span bounds;
3. every zone's day is replayed from its opening state, one task per zone and day.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.calendar import day_start
from kestrel.operators.demand import latest_reports
from kestrel.operators.features import CALENDAR_FEATURES, add_calendar_features, lag_names

REPORT = ["datetime", "received_at", "num_orders"]
_TIME = pa.timestamp("us")


class KnownReports:
    """The latest ``size`` report times of a zone and the last version received of each."""

    def __init__(self, size: int):
        self.size = size
        self.versions: dict[datetime, tuple[datetime, bool, int]] = {}

    def learn(self, time: datetime, received: datetime, orders: int | None) -> None:
        version = received, orders is not None, orders or 0
        if time not in self.versions or version > self.versions[time]:
            self.versions[time] = version
        if len(self.versions) > self.size:
            del self.versions[min(self.versions)]

    def before(self, time: datetime) -> list[int]:
        """Known numbers of orders before ``time``, latest first."""
        return [self.versions[t][2] for t in sorted(self.versions, reverse=True) if t < time]


def _rows(table: pa.Table, *columns: str) -> Iterable[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _opening_states(size: int) -> Callable[[pa.Table], pa.Table]:
    """What one zone knows at the start of each of its days."""
    def run(table: pa.Table) -> pa.Table:
        known, found = KnownReports(size), []
        for day, rows in groupby(sorted(_rows(table, "day", *REPORT), key=lambda r: r[0]), key=lambda r: r[0]):
            found += [(day, time, received, orders if given else None)
                      for time, (received, given, orders) in known.versions.items()]
            for _, time, received, orders in rows:
                if time is not None:
                    known.learn(time, received, orders)
        day, time, received, orders = zip(*found) if found else ([],) * 4
        return pa.table({"zone_id": pa.array([table["zone_id"][0].as_py()] * len(found), pa.int64()), "day": pa.array(day, _TIME),
                         "datetime": pa.array(time, _TIME), "received_at": pa.array(received, _TIME),
                         "num_orders": pa.array(orders, pa.int32())})

    return run


def _replayed(lags: int) -> Callable[[pa.Table], pa.Table]:
    """The numbers known at each interval of one zone's day; reports received at its very start are known."""
    def run(table: pa.Table) -> pa.Table:
        known, found = KnownReports(lags + 1), []
        for _, asked, time, received, orders in sorted(_rows(table, "at", "asked", *REPORT), key=lambda r: r[:2]):
            if asked:
                found.append((time, orders, known.before(time)[:lags]))
            else:
                known.learn(time, received, orders)
        time, orders, past = zip(*found) if found else ([],) * 3
        return pa.table({"zone_id": pa.array([table["zone_id"][0].as_py()] * len(found), pa.int64()), "datetime": pa.array(time, _TIME),
                         "num_orders": pa.array(orders, pa.int32()), "past": pa.array(past, pa.list_(pa.int32()))})

    return run


def features_as_known(typed: DataFrame, max_lag: int = 5, window_size: int = 3) -> DataFrame:
    """Calendar parts, lags and rolling mean of every zone and interval, from reports received by its start.

    A report is known at t if its own time is earlier than t and it was received by t; of several versions the last
    received by then counts.  Null counts are 0, and so are lags beyond the known reports.  ``num_orders`` is
    the final number.
    """
    size = max(max_lag, window_size)
    # an interval's own report may have come before it began, hence one more time than there are lags
    keep = size + 1
    at = F.greatest("received_at", "datetime")
    versions = typed.groupBy("zone_id", at.alias("at"), "datetime").agg(F.max(F.struct("received_at", "num_orders")).alias("v"))
    # of reports that arrive in bulk at one moment only the latest times can matter
    latest_first = F.row_number().over(Window.partitionBy("zone_id", "at").orderBy(F.desc("datetime")))
    arrivals = (versions.withColumn("place", latest_first).where(F.col("place") <= keep)
                .select("zone_id", day_start("at").alias("day"), "at", F.lit(False).alias("asked"), "datetime", "v.*"))
    asked = latest_reports(typed).select(
        "zone_id", day_start("datetime").alias("day"), F.col("datetime").alias("at"), F.lit(True).alias("asked"), *REPORT)

    of_day = arrivals.groupBy("zone_id", "day", "datetime").agg(F.max(F.struct("received_at", "num_orders")).alias("v"))
    newest = F.row_number().over(Window.partitionBy("zone_id", "day").orderBy(F.desc("datetime")))
    summaries = of_day.withColumn("place", newest).where(F.col("place") <= keep).select("zone_id", "day", "datetime", "v.*")
    days = asked.select("zone_id", "day").distinct().select(
        "*", *[F.lit(None).cast(kind).alias(name) for name, kind in zip(REPORT, ["timestamp_ntz", "timestamp_ntz", "int"])])
    opening = (summaries.unionByName(days).groupBy("zone_id")
               .applyInArrow(_opening_states(keep), "zone_id long, day timestamp_ntz, datetime timestamp_ntz, "
                                                    "received_at timestamp_ntz, num_orders int")
               .select("zone_id", "day", F.col("day").alias("at"), F.lit(False).alias("asked"), *REPORT))
    known = (opening.unionByName(arrivals).unionByName(asked).groupBy("zone_id", "day")
             .applyInArrow(_replayed(size), "zone_id long, datetime timestamp_ntz, num_orders int, past array<int>"))
    recent = F.slice("past", 1, window_size)
    mean = F.aggregate(recent, F.lit(0.0), lambda total, n: total + n) / F.greatest(F.size(recent), F.lit(1))
    lags = {name: F.coalesce(F.get("past", F.lit(i)), F.lit(0)) for i, name in enumerate(lag_names(max_lag))}
    return add_calendar_features(known).select(
        "zone_id", "datetime", F.coalesce("num_orders", F.lit(0)).alias("num_orders"), *CALENDAR_FEATURES,
        *[value.alias(name) for name, value in lags.items()], mean.alias("rolling_mean"))
