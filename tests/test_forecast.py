from datetime import datetime, timedelta

import pytest

from kestrel.functions.forest import load_forest
from kestrel.operators.forecast import series_ends
from kestrel.plans import demand_job as J
from kestrel.plans.demand_reports import demand_latest_report
from kestrel.sources.tables import forest_nodes


def _step_by_step(spark, folder):
    forest = load_forest(forest_nodes(spark, folder))
    series = {}
    for r in demand_latest_report(spark, folder).collect():
        series.setdefault(r.zone_id, []).append((r.datetime, r.num_orders or 0))
    expected = {}
    for zone, rows in series.items():
        times, orders = map(list, zip(*sorted(rows)))
        gaps = sorted(b - a for a, b in zip(times, times[1:]))
        if not gaps:
            continue
        for step in range(1, 25):
            at = times[-1] + step * gaps[(len(gaps) - 1) // 2]
            if orders[-1] is None:
                expected[zone, step] = at, None
                continue
            near = orders[-3:]
            row = {"month": at.month, "day": at.day, "day_of_week": at.isoweekday() % 7 + 1,
                   "rolling_mean": sum(near) / len(near),
                   **{f"lag_{k}": orders[-k] if k <= len(orders) else 0 for k in range(1, 6)}}
            orders.append(forest.predict_one(row))
            expected[zone, step] = at, orders[-1]
    return expected


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecasts_feed_the_next_step(spark, request, folder):
    folder = request.getfixturevalue(folder)
    expected = _step_by_step(spark, folder)
    rows = J.demand_forecast_ahead(spark, folder).collect()
    assert len(rows) == len(expected) > 0
    for r in rows:
        at, prediction = expected[r.zone_id, r.step]
        assert r.datetime == at and r.prediction == (prediction if prediction is None else pytest.approx(prediction))


def test_short_series_and_usual_interval(spark):
    start = datetime(2024, 3, 1)
    hours = {1: [0, 1, 2, 5, 9, 10, 12], 2: [0, 3], 3: [4]}
    df = spark.createDataFrame([(zone, start + timedelta(hours=h), h or None) for zone, at in hours.items() for h in at],
                               "zone_id long, datetime timestamp_ntz, num_orders int")
    ends = {r.zone_id: (r["last"], r.interval, r.history) for r in series_ends(df, 5).collect()}
    assert ends == {1: (start + timedelta(hours=12), 3600, [2, 5, 9, 10, 12]), 2: (start + timedelta(hours=3), 10800, [0, 3])}
