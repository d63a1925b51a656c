"""Strict, session-independent parsing of raw text columns.

The expressions give the same answer whatever the session's ANSI mode or time
zone: validation happens with regular expressions first and the typed value is
built only with ``try_*`` functions, so bad text becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'yyyy-MM-dd HH:mm:ss' with hours 00-23, minutes and seconds 00-59, nothing around it.
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# A plain decimal: optional sign, digits, optional point followed by digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _part(c: Column, start: int, length: int) -> Column:
    return F.substring(c, start, length).cast("int")


def parse_timestamp(c) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text to a wall-clock ``timestamp_ntz``.

    Null for null text, another layout, surrounding spaces or an impossible calendar
    date such as February 30.
    """
    c = _col(c)
    built = F.try_make_timestamp_ntz(
        _part(c, 1, 4), _part(c, 6, 2), _part(c, 9, 2),
        _part(c, 12, 2), _part(c, 15, 2), _part(c, 18, 2),
    )
    return F.when(c.rlike(TIMESTAMP_TEXT), built)


def is_valid_timestamp(c) -> Column:
    """True when :func:`parse_timestamp` yields a value; never null."""
    return F.coalesce(parse_timestamp(c).isNotNull(), F.lit(False))


def parse_decimal(c) -> Column:
    """Parse trimmed plain-decimal text to double; anything else ('', 'n/a', '1e2', '.') is null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def parse_int_toward_zero(c) -> Column:
    """Integer part (toward zero) of plain-decimal text; null when outside the 32-bit range.

    ``try_cast`` from double to int truncates toward zero and gives null when the
    integer part does not fit, in any ANSI mode.
    """
    return parse_decimal(c).try_cast("int")
