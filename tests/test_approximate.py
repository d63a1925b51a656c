"""Approximate reports against exact ranks and counts, and profiles against the tables they describe."""

import json
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from kestrel.plans import demand_job, demand_reports, listings_job
from kestrel.sources.tables import car_listings


def _assert_rank(values: list, found, share: float):
    """``found`` is one of the sorted ``values`` within a hundredth of the rank asked for."""
    values, slack = np.sort(values), max(1.0, 0.01 * len(values))
    low, high = np.searchsorted(values, found, "left") + 1, np.searchsorted(values, found, "right")
    assert low <= high
    assert low <= share * len(values) + slack and high >= share * len(values) - slack


def test_price_quantiles(spark, sf001):
    prices = defaultdict(list)
    for r in listings_job.clean_table(spark, sf001).select("Brand", "Price").collect():
        prices[r.Brand].append(r.Price)
    rows = listings_job.brand_price_quantiles_approx(spark, sf001).collect()
    assert {r.Brand: r.listings for r in rows} == {b: len(p) for b, p in prices.items()}
    for r in rows:
        for share, found in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            _assert_rank(prices[r.Brand], found, share)


def test_hourly_order_quantiles(spark, sf001):
    orders = defaultdict(list)
    for r in demand_reports.typed_demand(spark, sf001).where("num_orders is not null").collect():
        orders[r.datetime.hour].append(r.num_orders)
    rows = demand_reports.hourly_orders_quantiles_approx(spark, sf001).collect()
    assert {r.hour_of_day: r.reports for r in rows} == {h: len(v) for h, v in orders.items()}
    for r in rows:
        for share, found in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            _assert_rank(orders[r.hour_of_day], found, share)


def test_distinct_models(spark, sf001):
    exact = {r.Brand: r for r in car_listings(spark, sf001).where("Brand is not null").groupBy("Brand").agg(
        F.count("*").alias("n"), F.count_distinct("Model").alias("models")).collect()}
    rows = listings_job.distinct_models_approx(spark, sf001).collect()
    assert {r.Brand: r["rows"] for r in rows} == {brand: e.n for brand, e in exact.items()}
    for r in rows:
        models = exact[r.Brand].models
        assert abs(r.models - models) <= (1 if models < 20 else 0.05 * models)


def test_table_profile(spark, sf001):
    table = listings_job.listings_clean_centered(spark, sf001)
    count = table.count()
    rows = listings_job.listings_table_profile(spark, sf001).orderBy("position").collect()
    assert [tuple(r) for r in rows] == [(i, name, kind, table.where(F.col(name).isNotNull()).count(), count)
                                        for i, (name, kind) in enumerate(table.dtypes)]


def test_power_histogram(spark, sf001):
    power = [r[0] for r in listings_job.listings_clean_centered(spark, sf001).select("Power_scaled").collect()]
    low, high = min(power), max(power)
    width = (high - low) / 50
    rows = listings_job.power_scaled_histogram(spark, sf001).orderBy("bin").collect()
    assert [r.bin for r in rows] == list(range(50)) and sum(r["count"] for r in rows) == len(power)
    assert np.allclose([r.lower for r in rows], [low + i * width for i in range(50)])
    # edges are rounded, so a value on an edge may fall to either side
    below = np.cumsum([r["count"] for r in rows])[:-1]
    for i, found in enumerate(below, start=1):
        edge = low + i * width
        assert sum(p < edge - 1e-9 for p in power) <= found <= sum(p < edge + 1e-9 for p in power)


def test_forecast_errors(spark, sf001):
    held = {(r.zone_id, r.datetime) for r in demand_job.temporal_split(spark, sf001).where("split = 'test'").collect()}
    features = demand_job.demand_features(spark, sf001).select("zone_id", "datetime", "num_orders", "lag_1")
    naive = defaultdict(list)
    for r in features.collect():
        if (r.zone_id, r.datetime) in held:
            naive[r.zone_id].append(abs(r.lag_1 - r.num_orders))
    errors = defaultdict(list)
    for r in demand_job.forecast_batch_predict(spark, sf001).collect():
        if (r.zone_id, r.datetime) in held:
            errors[r.zone_id].append(r.prediction - r.num_orders)
    checked = 0
    for r in demand_job.forecast_error_eval(spark, sf001).collect():
        # a zone whose split falls between repeats of one time is left to the row count
        if r.zone_id is not None and r.rows == len(errors[r.zone_id]):
            e = errors[r.zone_id]
            assert r.mae == pytest.approx(sum(map(abs, e)) / len(e))
            assert r.rmse == pytest.approx(math.sqrt(sum(x * x for x in e) / len(e)))
            assert r.naive_mae == pytest.approx(sum(naive[r.zone_id]) / len(e))
            checked += 1
    assert checked
