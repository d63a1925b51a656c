import datetime as dt

from pyspark.sql import functions as F

from kestrel.functions.calendar import day_start, hour_start, iso_weekday, seconds_between
from kestrel.functions.parsing import parse_decimal, parse_int_toward_zero, parse_timestamp


def test_plain_decimal_and_integer_parts(spark):
    texts = ["12", " 12 ", "12.7", "-12.7", "1e2", "abc", "", "3000000000", ".", "n/a", None,
             "+5", "2147483647.9", "-2147483648.5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_decimal("t").alias("d"), parse_int_toward_zero("t").alias("i")).collect()
    got = [(r.d, r.i) for r in rows]
    assert got == [(12.0, 12), (12.0, 12), (12.7, 12), (-12.7, -12), (None, None), (None, None),
                   (None, None), (3e9, None), (None, None), (None, None), (None, None),
                   (5.0, 5), (2147483647.9, 2147483647), (-2147483648.5, -2147483648)]


def test_strict_timestamps(spark):
    texts = ["2023-03-01 00:26:31", "2023-02-30 07:10:00", "2023-06-01 24:10:00",
             "2023/05/01 10:00", "", None, " 2023-03-01 00:26:31", "2024-02-29 23:59:59",
             "2023-03-12 02:30:00", "31-05-2023 08:00:00", "2023-03-01 00:26:60"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_timestamp("t").alias("ts")).collect()]
    assert got == [dt.datetime(2023, 3, 1, 0, 26, 31), None, None, None, None, None, None,
                   dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2023, 3, 12, 2, 30),
                   None, None]


def test_calendar_parts_ignore_session_time_zone(spark):
    # 02:30 on 2023-03-12 does not exist in the test session's zone (a DST jump).
    df = spark.createDataFrame([("2023-03-12 02:30:00", "2023-03-12 01:50:00")], "a string, b string")
    r = df.select(hour_start(parse_timestamp("a")).alias("h"), day_start(parse_timestamp("a")).alias("d"),
                  iso_weekday(parse_timestamp("a")).alias("w"),
                  seconds_between(parse_timestamp("b"), parse_timestamp("a")).alias("s")).first()
    assert r.h == dt.datetime(2023, 3, 12, 2, 0)
    assert r.d == dt.datetime(2023, 3, 12)
    assert r.w == 7
    assert r.s == 2400


def test_line_breaks_are_not_part_of_a_value(spark):
    row = spark.createDataFrame([("12\n", "2023-03-01 09:00:00\n")], "n string, t string").select(
        parse_decimal(F.concat(F.lit("1"), "n")).alias("n"), parse_timestamp("t").alias("t")).first()
    assert row.n is None and row.t is None
