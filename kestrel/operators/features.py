"""Calendar, lag and rolling-mean features over per-zone demand series.

Lags count rows, not elapsed time; gaps are not filled.  All look-back features
are computed with :func:`kestrel.operators.series.lookback_window`, so a zone
with most of the rows is still processed by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.calendar import sunday_weekday
from kestrel.operators.demand import SERIES_KEY, with_series_position
from kestrel.operators.series import POSITION, lookback_window

CALENDAR_FEATURES = ["month", "day", "day_of_week"]


def lag_names(max_lag: int) -> list[str]:
    return [f"lag_{i}" for i in range(1, max_lag + 1)]


def feature_names(max_lag: int = 5) -> list[str]:
    """Feature columns in model order: calendar parts, lags, rolling mean."""
    return CALENDAR_FEATURES + lag_names(max_lag) + ["rolling_mean"]


def add_calendar_features(df: DataFrame, ts: str = "datetime") -> DataFrame:
    """Add ``month`` 1-12, ``day`` 1-31 and ``day_of_week`` with Sunday = 1."""
    return df.withColumns({
        "month": F.month(ts),
        "day": F.dayofmonth(ts),
        "day_of_week": sunday_weekday(ts),
    })


def _series(typed: DataFrame, positioned: DataFrame | None) -> DataFrame:
    return positioned if positioned is not None else with_series_position(typed, size_col=None)


def lag_features(typed: DataFrame, max_lag: int = 5, column: str = "num_orders",
                 positioned: DataFrame | None = None) -> DataFrame:
    """Add ``lag_1..lag_n`` (the value k rows earlier in the zone series), then fill nulls with 0."""
    lags = lag_names(max_lag)

    def compute(frame, w):
        return frame.withColumns({f"lag_{i}": F.lag(column, i).over(w)
                                  for i in range(1, max_lag + 1)})

    out = lookback_window(_series(typed, positioned), SERIES_KEY, max_lag, compute)
    return out.fillna(0, subset=[column] + lags)


def rolling_mean_features(typed: DataFrame, window_size: int = 3, column: str = "num_orders",
                          positioned: DataFrame | None = None) -> DataFrame:
    """Add ``rolling_mean``: mean of the non-null values among the previous ``window_size`` rows.

    Nulls are skipped rather than counted as zero; afterwards nulls in the value
    and the mean become 0, so a series' first row gets 0.
    """
    def compute(frame, w):
        return frame.withColumn(
            "rolling_mean", F.avg(column).over(w.rowsBetween(-window_size, -1)))

    out = lookback_window(_series(typed, positioned), SERIES_KEY, window_size, compute)
    return out.fillna(0, subset=[column, "rolling_mean"])


def moving_average(typed: DataFrame, window_size: int = 3, column: str = "num_orders",
                   name: str = "rolling_avg_prev_3",
                   positioned: DataFrame | None = None) -> DataFrame:
    """Mean of the non-null values among the previous ``window_size`` rows; no filling."""
    def compute(frame, w):
        return frame.withColumn(name, F.avg(column).over(w.rowsBetween(-window_size, -1)))

    return lookback_window(_series(typed, positioned), SERIES_KEY, window_size, compute)


def demand_features(typed: DataFrame, max_lag: int = 5, window_size: int = 3,
                    column: str = "num_orders",
                    positioned: DataFrame | None = None) -> DataFrame:
    """Calendar parts, lags and rolling mean per zone series, as prepared for the forecaster.

    Order of operations follows the training job: lags first, then every null in the
    value and the lags becomes 0, then the rolling mean of the *filled* values of the
    previous rows (0 for a series' first row).  One window pass computes all of it.
    """
    lags = lag_names(max_lag)
    filled = F.coalesce(F.col(column), F.lit(0))

    def compute(frame, w):
        cols = {f"lag_{i}": F.coalesce(F.lag(column, i).over(w), F.lit(0))
                for i in range(1, max_lag + 1)}
        cols["rolling_mean"] = F.coalesce(
            F.avg(filled).over(w.rowsBetween(-window_size, -1)), F.lit(0.0))
        return frame.withColumns(cols)

    out = lookback_window(_series(typed, positioned), SERIES_KEY,
                          max(max_lag, window_size), compute)
    out = add_calendar_features(out).withColumn(column, filled)
    return out.select(*[c for c in out.columns if c not in CALENDAR_FEATURES + lags
                        + ["rolling_mean"]], *CALENDAR_FEATURES, *lags, "rolling_mean")


__all__ = [
    "CALENDAR_FEATURES", "POSITION", "add_calendar_features", "demand_features",
    "feature_names", "lag_features", "lag_names", "moving_average", "rolling_mean_features",
]
