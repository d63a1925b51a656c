import os

import pytest
from pyspark.sql import functions as F

from kestrel.plans import demand_job as J
from kestrel.sources.models import load_scaler
from tests.oracle import assert_matches, normalized

WITH_SQL = ["lag_features", "rolling_mean_features", "demand_features", "temporal_split",
            "split_remainder_distinct", "demand_scaler_params", "demand_train_test"]


@pytest.mark.parametrize("name", WITH_SQL)
def test_demand_job_result_matches_sql(spark, sf001, name):
    assert_matches(getattr(J, name)(spark, sf001), sf001, getattr(J, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["demand_features", "temporal_split"])
def test_demand_job_result_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches(getattr(J, name)(spark, odd), odd, getattr(J, name.upper() + "_SQL"))


def test_split_covers_input_and_test_is_latest(spark, sf001):
    split = J.temporal_split(spark, sf001)
    assert split.count() == J.typed_demand(spark, sf001).count()
    bounds = split.groupBy("zone_id").agg(
        F.max(F.when(F.col("split") == "train", F.col("datetime"))).alias("last_train"),
        F.min(F.when(F.col("split") == "test", F.col("datetime"))).alias("first_test"))
    assert bounds.where(F.col("first_test") < F.col("last_train")).count() == 0


def test_features_do_not_depend_on_later_rows(spark, sf001):
    typed = J.typed_demand(spark, sf001)
    cut = __import__("datetime").datetime(2023, 6, 1)
    full = J.demand_feature_table(typed).where(F.col("datetime") < cut)
    early = J.demand_feature_table(typed.where(F.col("datetime") < cut))
    cols = ["zone_id", "datetime", "num_orders"] + J.FEATURES
    assert normalized(full.select(cols).collect()) == normalized(early.select(cols).collect())


def test_forecast_error_has_overall_row(spark, sf001):
    rows = J.forecast_error_eval(spark, sf001).collect()
    overall = [r for r in rows if r.zone_id is None]
    assert len(overall) == 1
    assert overall[0].rows == sum(r.rows for r in rows if r.zone_id is not None)


def test_demand_job_from_csv(spark, sf001, tmp_folder):
    src = os.path.join(tmp_folder, "taxi")
    raw = spark.read.parquet(os.path.join(sf001, "taxi_demand.parquet"))
    raw.coalesce(1).write.option("header", "true").option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss") \
        .csv(src)
    out = os.path.join(tmp_folder, "out")
    paths = J.run_demand_job(spark, src, out)
    for name in ("train", "test"):
        assert os.path.isfile(paths[name])
    expected = J.demand_train_test(spark, sf001)
    scaled = [f"{f}_scaled" for f in J.FEATURES]
    train = spark.read.option("header", "true").option("inferSchema", "true").csv(paths["train"])
    assert train.columns == scaled + ["num_orders"]
    assert train.count() == expected.where(F.col("split") == "train").count()
    scaler = load_scaler(spark, paths["scaler"])
    assert scaler.features == J.FEATURES and scaler.center is True


def test_a_series_without_a_zone(spark, tmp_folder):
    path = os.path.join(tmp_folder, "city.csv")
    with open(path, "w") as f:
        f.write("orders,at\n" + "".join(f"{i % 17},2023-03-{1 + i // 24:02d} {i % 24:02d}:00:00\n" for i in reversed(range(240))))
    paths = J.run_demand_job(spark, path, os.path.join(tmp_folder, "out"), time_column="at",
                             count_column="orders", zone_column=None)
    with open(paths["train"]) as f:
        assert [int(line.rpartition(",")[2]) for line in f.readlines()[1:]] == [i % 17 for i in range(216)]
