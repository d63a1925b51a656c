"""Features as known at each interval, and forecasts replayed from past days, against plain loops."""

import random
from datetime import datetime, timedelta

import pytest

from kestrel.functions.forest import load_forest
from kestrel.operators.demand import typed_reports
from kestrel.operators.known_features import features_as_known
from kestrel.plans import demand_job as J
from kestrel.plans.demand_reports import demand_latest_report, typed_demand
from kestrel.sources.tables import TAXI_DEMAND_SCHEMA, forest_nodes


def _version(r):
    return r.received_at, r.num_orders is not None, r.num_orders or 0


def _as_known(reports):
    zones, expected = {}, {}
    for r in reports:
        zones.setdefault(r.zone_id, []).append(r)
    for zone, rows in zones.items():
        for t in {r.datetime for r in rows}:
            known = {}
            for r in rows:
                if r.datetime < t and r.received_at <= t:
                    known[r.datetime] = max(known.get(r.datetime, _version(r)), _version(r))
            past = [known[d][2] for d in sorted(known, reverse=True)]
            near = past[:3]
            final = max(_version(r) for r in rows if r.datetime == t)[2]
            expected[zone, t] = (final, t.month, t.day, t.isoweekday() % 7 + 1, *(past + [0] * 5)[:5],
                                 pytest.approx(sum(near) / max(len(near), 1)))
    return expected


def _check(found, reports):
    expected = _as_known(reports)
    rows = found.collect()
    assert len(rows) == len(expected)
    for r in rows:
        assert tuple(r)[2:] == expected[r.zone_id, r.datetime]


def test_given_reports(spark, odd):
    zones = typed_demand(spark, odd).groupBy("zone_id").count().where("count < 3000").select("zone_id")
    reports = typed_demand(spark, odd).join(zones, "zone_id").where("datetime < '2023-05-01'").collect()
    assert len(reports) > 100
    found = J.demand_features_as_known(spark, odd).join(zones, "zone_id").where("datetime < '2023-05-01'")
    _check(found, reports)


def test_late_early_and_bulk_arrivals(spark):
    chance, start = random.Random(3), datetime(2024, 2, 27)
    rows = []
    for _ in range(500):
        at = start + timedelta(hours=chance.randrange(150))
        received = chance.choice([at, at - timedelta(hours=2), at + timedelta(minutes=chance.randrange(9000)), start + timedelta(days=4)])
        rows.append((chance.choice([1, 1, 1, 2]), str(at), chance.choice([None, *range(9)]), received))
    reports = typed_reports(spark.createDataFrame(rows + rows[:50], TAXI_DEMAND_SCHEMA))
    _check(features_as_known(reports), reports.collect())
    assert features_as_known(reports.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecasts_replayed_from_past_days(spark, request, folder):
    folder = request.getfixturevalue(folder)
    forest, series, errors = load_forest(forest_nodes(spark, folder)), {}, {}
    for r in demand_latest_report(spark, folder).collect():
        series.setdefault(r.zone_id, {})[r.datetime] = r.num_orders or 0
    for actual in series.values():
        for day in {t.replace(hour=0, minute=0, second=0) for t in actual}:
            times = sorted(t for t in actual if t < day)
            if len(times) < 2:
                continue
            gaps, orders = sorted(b - a for a, b in zip(times, times[1:])), [actual[t] for t in times[-5:]]
            last = orders[-1]
            for step in range(1, 25):
                at, near = times[-1] + step * gaps[(len(gaps) - 1) // 2], orders[-3:]
                orders.append(forest.predict_one({
                    "month": at.month, "day": at.day, "day_of_week": at.isoweekday() % 7 + 1, "rolling_mean": sum(near) / len(near),
                    **{f"lag_{k}": orders[-k] if k <= len(orders) else 0 for k in range(1, 6)}}))
                if orders[-1] is None:
                    break
                if at in actual:
                    errors.setdefault(step, []).append((orders[-1] - actual[at], last - actual[at]))
    found = {r.step: tuple(r)[1:] for r in J.demand_horizon_backtest(spark, folder).collect()}
    assert found == {step: (len(e), pytest.approx(sum(abs(a) for a, _ in e) / len(e)),
                            pytest.approx((sum(a * a for a, _ in e) / len(e)) ** 0.5),
                            pytest.approx(sum(abs(b) for _, b in e) / len(e))) for step, e in errors.items()}
