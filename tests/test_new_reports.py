"""Reports that combine tables or need brute-force checks."""

import numpy as np
import pytest

from kestrel.operators.requests import FEATURES
from kestrel.plans import demand_job, listings_job
from tests.oracle import assert_matches


@pytest.mark.parametrize("name", ["brand_model_depreciation", "listings_price_check", "brand_price_stats"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_listing_reports_match_sql(spark, request, folder, name):
    folder = request.getfixturevalue(folder)
    assert_matches(getattr(listings_job, name)(spark, folder), folder, getattr(listings_job, name.upper() + "_SQL"))


def test_city_series(spark, sf001):
    rows = demand_job.city_hourly_train_test(spark, sf001).orderBy("hour").collect()
    latest = {}
    from kestrel.plans.demand_reports import demand_latest_report
    for r in demand_latest_report(spark, sf001).collect():
        hour = r.datetime.replace(minute=0, second=0)
        latest[hour] = latest.get(hour, 0) + (r.num_orders or 0)
    assert {r.hour: r.total_orders for r in rows} == latest
    split = len(rows) - len(rows) // 10
    assert [r.split for r in rows] == ["train"] * split + ["test"] * (len(rows) - split)
    totals = np.array([0] + [r.total_orders for r in rows[:-1]], float)
    scaled = (totals - totals[:split].mean()) / totals[:split].std(ddof=1)
    assert np.allclose(scaled, [r.lag_1_scaled for r in rows])
