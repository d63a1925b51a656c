import pytest

from kestrel.plans import demand_reports as R
from tests.oracle import assert_matches

REPORTS = [
    "daily_totals", "hourly_profile", "monthly_totals", "weekday_profile",
    "weekday_hour_profile", "daily_change", "peak_days", "last_day_rows", "top_ranked_rows",
    "moving_average_prev3", "zone_daily_totals", "zone_hourly_totals", "zone_weekday_profile",
    "zone_weekday_hour_profile", "zone_top_ranked", "zone_peak_days", "zone_last_day_rows",
    "zone_daily_change", "zone_time_gaps", "demand_repeated_reports", "demand_latest_report",
    "demand_zone_summary", "demand_timestamp_quarantine", "calendar_features",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, sf001, name):
    df = getattr(R, name)(spark, sf001)
    assert_matches(df, sf001, getattr(R, name.upper() + "_SQL"))


@pytest.mark.parametrize("name", ["daily_totals", "moving_average_prev3", "zone_time_gaps",
                                  "demand_repeated_reports", "demand_zone_summary"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    df = getattr(R, name)(spark, odd)
    assert_matches(df, odd, getattr(R, name.upper() + "_SQL"))


def test_ingest_matches_sql(spark, sf001):
    assert_matches(R.demand_ingest_typed(spark, sf001), sf001, R.DEMAND_INGEST_TYPED_SQL)


def test_ingest_job_partitions_quarantines_and_replaces(spark, sf001, tmp_folder):
    import os
    raw = spark.read.parquet(os.path.join(sf001, "taxi_demand.parquet"))
    src = os.path.join(tmp_folder, "csv")
    raw.coalesce(1).write.option("header", "true") \
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv(src)
    table, quarantine = os.path.join(tmp_folder, "t"), os.path.join(tmp_folder, "q")
    for _ in range(2):
        R.run_demand_ingest(spark, src, table, quarantine)
    typed = spark.read.parquet(table)
    bad = spark.read.parquet(quarantine)
    assert typed.count() + bad.count() == raw.count()
    (load,) = [name for name in os.listdir(table) if name.startswith("load=")]
    assert any(name.startswith("day=") for name in os.listdir(os.path.join(table, load)))
    assert typed.count() == R.demand_ingest_typed(spark, sf001).count()


def test_a_second_drop_keeps_the_first(spark, tmp_folder):
    import os
    table, quarantine = os.path.join(tmp_folder, "t"), os.path.join(tmp_folder, "q")
    for name in ("a", "b", "b"):
        path = os.path.join(tmp_folder, f"{name}.csv")
        with open(path, "w") as f:
            f.write("zone_id,datetime,num_orders,received_at\n1,2023-03-01 09:00:00,5,\n2,bad,1,\n")
        R.run_demand_ingest(spark, path, table, quarantine)
    assert spark.read.parquet(table).count() == 2 and spark.read.parquet(quarantine).count() == 2


def test_a_corrected_file_leaves_no_old_rows(spark, tmp_folder):
    import os
    table, quarantine, path = (os.path.join(tmp_folder, name) for name in ("t", "q", "a.csv"))
    header = "zone_id,datetime,num_orders,received_at\n"
    for rows in ("1,2023-03-01 09:00:00,5,\n1,2023-03-02 09:00:00,6,\n2,bad,1,\n", "1,2023-03-02 09:00:00,7,\n"):
        with open(path, "w") as f:
            f.write(header + rows)
        R.run_demand_ingest(spark, path, table, quarantine)
    assert [(str(r.day), r.num_orders) for r in spark.read.parquet(table).collect()] == [("2023-03-02", 7)]
    assert spark.read.parquet(quarantine).count() == 0
