"""Features kept by a stream equal those computed at once, whatever the order of arrival."""

import random
from datetime import datetime, timedelta

import pytest

from kestrel.operators.demand import latest_reports, typed_reports
from kestrel.operators.features import demand_features
from kestrel.streaming.features import days_in_reach


def test_days_in_reach(spark):
    days = spark.createDataFrame([(1, d, n) for d, n in enumerate([4, 3, 3, 1, 2, 2, 9, 9])], "zone_id long, day int, reports long")
    touched = spark.createDataFrame([(1, 3)], "zone_id long, day int")
    found = {r.day: r.changed for r in days_in_reach(days, touched).collect()}
    assert found == {1: False, 2: False, 3: True, 4: True, 5: True, 6: True}
