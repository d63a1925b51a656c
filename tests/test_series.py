"""Blocked look-back windows equal one plain window over the whole series."""

import datetime as dt
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.calendar import hour_start
from kestrel.operators.demand import series_order, typed_reports, with_series_position
from kestrel.operators.series import lookback_window, with_position
from kestrel.operators.split import label_split, split_series

ROWS = st.lists(
    st.tuples(st.integers(1, 3), st.integers(0, 40), st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=60)


def _frame(spark, rows):
    base = dt.datetime(2023, 3, 1)
    data = [(z, base + dt.timedelta(hours=h), v) for z, h, v in rows]
    return spark.createDataFrame(data, "zone_id long, datetime timestamp_ntz, num_orders int")


def _features(frame, w):
    return frame.withColumns({
        "lag_1": F.lag("num_orders", 1).over(w),
        "lag_3": F.lag("num_orders", 3).over(w),
        "mean3": F.avg("num_orders").over(w.rowsBetween(-3, -1)),
    })


@settings(max_examples=15, deadline=None)
@given(rows=ROWS, block=st.integers(3, 7))
def test_blocked_window_equals_plain_window(spark, rows, block):
    df = _frame(spark, rows)
    order = [F.col("datetime"), F.col("num_orders").asc_nulls_first()]
    positioned = with_position(df, ["zone_id"], order, F.to_date("datetime"))
    blocked = lookback_window(positioned, ["zone_id"], 3, _features, block_rows=block)
    plain = _features(df, Window.partitionBy("zone_id").orderBy(*order))
    cols = ["zone_id", "datetime", "num_orders", "lag_1", "lag_3", "mean3"]
    assert sorted(map(tuple, blocked.select(cols).collect()), key=repr) == \
        sorted(map(tuple, plain.select(cols).collect()), key=repr)


@settings(max_examples=10, deadline=None)
@given(rows=ROWS)
def test_positions_are_dense_and_ordered(spark, rows):
    df = _frame(spark, rows)
    order = [F.col("datetime"), F.col("num_orders").asc_nulls_first()]
    out = with_position(df, ["zone_id"], order, F.to_date("datetime")).collect()
    by_zone = {}
    for r in out:
        by_zone.setdefault(r.zone_id, []).append(r)
    for zone_rows in by_zone.values():
        zone_rows.sort(key=lambda r: r._pos)
        assert [r._pos for r in zone_rows] == list(range(len(zone_rows)))
        assert all(r._series_size == len(zone_rows) for r in zone_rows)
        keys = [(r.datetime, -1 if r.num_orders is None else r.num_orders) for r in zone_rows]
        assert keys == sorted(keys)


def test_block_smaller_than_lookback_is_refused(spark):
    df = _frame(spark, [(1, 0, 1)])
    positioned = with_position(df, ["zone_id"], [F.col("datetime")], F.to_date("datetime"))
    try:
        lookback_window(positioned, ["zone_id"], 5, _features, block_rows=3)
    except ValueError:
        return
    raise AssertionError("expected a ValueError")


def test_positions_do_not_depend_on_the_bucket(spark):
    # one made-up zone holds nearly all reports, many within an hour
    rows = [(1 if i % 20 else 2, f"2023-03-0{1 + i % 3} 0{i % 4}:{i * 7 % 60:02d}:{i % 60:02d}", i % 9, None) for i in range(900)]
    typed = typed_reports(spark.createDataFrame(rows, "zone_id long, datetime string, num_orders int, received_at timestamp_ntz"))
    found = [sorted(map(str, with_series_position(typed, bucket=bucket).drop("_bucket").collect()))
             for bucket in (F.to_date, hour_start, F.col, lambda _: F.lit(0))]
    assert found[0] == found[1] == found[3] and len(found[2]) == 900


@pytest.mark.parametrize("fraction", [0.0, 0.1, 0.37, 0.9])
def test_split_by_selection_equals_positions(spark, fraction):
    draw = random.Random(3)
    start = dt.datetime(2024, 1, 1)
    sizes = {0: 4, 1: 60, 3: 9, 9: 700}
    rows = [(zone, start + dt.timedelta(minutes=draw.randrange(60 * zone * zone + 1)), draw.choice([None, 1, 2, 3]))
            for zone, size in sizes.items() for _ in range(size)] + [(None, start, 1)] * 11
    table = spark.createDataFrame(rows, "zone_id long, datetime timestamp_ntz, num_orders int").repartition(4)
    found = split_series(table, ["zone_id"], series_order(), hour_start("datetime"), fraction)
    expected = label_split(with_series_position(table), fraction).select(found.columns)
    count = lambda frame: sorted(map(str, frame.groupBy(*found.columns).count().collect()))
    assert count(found) == count(expected)


def test_only_the_bucket_with_the_cut_is_sorted(spark):
    rows = spark.range(100).selectExpr("id % 3 as k", "id as at")
    plan = split_series(rows, ["k"], [F.col("at")], F.floor(F.col("at") / 10))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" in plan
