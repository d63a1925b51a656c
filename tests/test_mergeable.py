"""Stored statistics of parts answer like one pass over all rows."""

import numpy as np
from pyspark.sql import functions as F
from kestrel.operators.scaling import fit_scaler, merged_scaler, part_statistics
from kestrel.plans.demand_job import FEATURES, demand_feature_table, typed_demand


def test_merged_scaler_equals_a_full_fit(spark, sf001):
    table = demand_feature_table(typed_demand(spark, sf001)).withColumn("far", F.col("lag_1") + 1e9).withColumn("day_date", F.to_date("datetime"))
    names = [*FEATURES, "far"]
    whole, merged = fit_scaler(table, names), merged_scaler(part_statistics(table, ["day_date"], names))
    assert merged.features == names and merged.rows == whole.rows
    assert np.allclose(merged.means, whole.means, rtol=1e-12) and np.allclose(merged.sds, whole.sds, rtol=1e-7)


def test_statistics_of_few_or_null_values(spark):
    rows = spark.createDataFrame([(1, None, 2.0), (2, None, None), (2, None, 4.0), (3, None, None)], "day int, a double, b double")
    found = merged_scaler(part_statistics(rows, ["day"], ["a", "b"]))
    assert (found.means, found.sds) == ([None, 3.0], [None, 2 ** 0.5])
    assert merged_scaler(part_statistics(rows.limit(0), ["day"], ["a"])).features == []
