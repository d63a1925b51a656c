"""Calendar parts and truncations of wall-clock (``timestamp_ntz``) values.

Truncation goes through ``date`` and day-time intervals, which never involve
the session time zone, so a skipped or repeated local hour cannot shift a bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def day_start(ts) -> Column:
    """Midnight of the value's day, as ``timestamp_ntz``."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def month_start(ts) -> Column:
    """First day of the value's month at midnight, as ``timestamp_ntz``."""
    return F.trunc(F.to_date(_col(ts)), "month").cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The value truncated to its clock hour, as ``timestamp_ntz``."""
    ts = _col(ts)
    return day_start(ts) + F.make_dt_interval(hours=F.hour(ts))


def iso_weekday(ts) -> Column:
    """Day of week numbered Monday 1 to Sunday 7 (the SQL reports' convention)."""
    return (F.weekday(_col(ts)) + 1).cast("int")


def sunday_weekday(ts) -> Column:
    """Day of week numbered Sunday 1 to Saturday 7 (the feature convention)."""
    return F.dayofweek(_col(ts))


def epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00:00 of a wall-clock value, fraction dropped.

    Built from the date and the clock fields: ``timestamp_diff`` and casts to
    ``timestamp`` consult the session time zone and shift across daylight-saving
    changes, which wall-clock data must not do.
    """
    ts = _col(ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * 86400
            + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (``start`` on a whole second), rounded down."""
    return epoch_seconds(end) - epoch_seconds(start)
