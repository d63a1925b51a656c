"""Demand analytics: period totals, seasonal profiles, peaks, rankings and feed health.

Each report reads the raw ``taxi_demand`` table of a folder, keeps the rows whose
``datetime`` is valid 'yyyy-MM-dd HH:mm:ss' text, and aggregates them; repeated
and late reports count each time unless stated.  The ``*_SQL`` constants state
the same results in DuckDB SQL over a view named ``taxi_demand``; the tests compare
each report with its statement.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.calendar import iso_weekday
from kestrel.operators import demand as D
from kestrel.operators.features import moving_average
from kestrel.sources.csv import read_demand_csv
from kestrel.sources.keyed import merge_rows
from kestrel.sources.tables import taxi_demand


def typed_demand(spark: SparkSession, folder: str) -> DataFrame:
    return D.typed_reports(taxi_demand(spark, folder))


# Valid rows of taxi_demand with datetime parsed (DuckDB).
TYPED_DEMAND_SQL = """
WITH typed AS (
  SELECT zone_id,
         CASE WHEN regexp_full_match(datetime,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS datetime,
         num_orders, received_at
  FROM taxi_demand
), valid AS (SELECT * FROM typed WHERE datetime IS NOT NULL)
"""

# Every row of taxi_demand with its raw text and parsed time side by side (DuckDB).
PARSED_DEMAND_SQL = """
WITH parsed AS (
  SELECT zone_id, datetime,
         CASE WHEN regexp_full_match(datetime,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts,
         num_orders, received_at
  FROM taxi_demand)
"""


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total orders per calendar day over all zones."""
    return D.daily_totals(typed_demand(spark, folder)).orderBy("day")


DAILY_TOTALS_SQL = TYPED_DEMAND_SQL + """
SELECT CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
       CAST(SUM(num_orders) AS BIGINT) AS total_orders
FROM valid GROUP BY 1 ORDER BY 1
"""


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders per report for each hour of day."""
    return D.hourly_profile(typed_demand(spark, folder)).orderBy("hour_of_day")


HOURLY_PROFILE_SQL = TYPED_DEMAND_SQL + """
SELECT CAST(hour(datetime) AS INTEGER) AS hour_of_day, AVG(num_orders) AS avg_orders
FROM valid GROUP BY 1 ORDER BY 1
"""


def monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total orders per calendar month."""
    return D.monthly_totals(typed_demand(spark, folder)).orderBy("month")


MONTHLY_TOTALS_SQL = TYPED_DEMAND_SQL + """
SELECT CAST(date_trunc('month', CAST(datetime AS DATE)) AS TIMESTAMP) AS month,
       CAST(SUM(num_orders) AS BIGINT) AS total_orders
FROM valid GROUP BY 1 ORDER BY 1
"""


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders per report for each weekday, Monday 1 to Sunday 7."""
    return D.weekday_profile(typed_demand(spark, folder)).orderBy("day_of_week")


WEEKDAY_PROFILE_SQL = TYPED_DEMAND_SQL + """
SELECT CAST(isodow(datetime) AS INTEGER) AS day_of_week, AVG(num_orders) AS avg_orders
FROM valid GROUP BY 1 ORDER BY 1
"""


def weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders per report for each weekday and hour of day."""
    return (D.weekday_hour_profile(typed_demand(spark, folder))
            .orderBy("day_of_week", "hour_of_day"))


WEEKDAY_HOUR_PROFILE_SQL = TYPED_DEMAND_SQL + """
SELECT CAST(isodow(datetime) AS INTEGER) AS day_of_week,
       CAST(hour(datetime) AS INTEGER) AS hour_of_day, AVG(num_orders) AS avg_orders
FROM valid GROUP BY 1, 2 ORDER BY 1, 2
"""


def daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Daily totals with the change from the previous day that has data."""
    return D.daily_change(typed_demand(spark, folder))


DAILY_CHANGE_SQL = TYPED_DEMAND_SQL + """
, daily AS (
  SELECT CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
         CAST(SUM(num_orders) AS BIGINT) AS total_orders
  FROM valid GROUP BY 1)
SELECT day, total_orders,
       total_orders - LAG(total_orders) OVER (ORDER BY day) AS diff_with_prev_day
FROM daily ORDER BY day
"""


def peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Days whose total exceeds 1.5 times the mean daily total, largest first."""
    return D.peak_days(typed_demand(spark, folder))


PEAK_DAYS_SQL = TYPED_DEMAND_SQL + """
, daily AS (
  SELECT CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
         CAST(SUM(num_orders) AS BIGINT) AS total_orders
  FROM valid GROUP BY 1)
SELECT day, total_orders FROM daily
WHERE total_orders > 1.5 * (SELECT AVG(total_orders) FROM daily)
ORDER BY total_orders DESC, day
"""


def last_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """All reports in the 24 hours before the latest report time, in time order."""
    return D.last_day_rows(typed_demand(spark, folder))


LAST_DAY_ROWS_SQL = TYPED_DEMAND_SQL + """
SELECT datetime, num_orders FROM valid
WHERE datetime > (SELECT MAX(datetime) FROM valid) - INTERVAL 1 DAY
ORDER BY datetime
"""


def top_ranked_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The ten reports with most orders and their rank."""
    return D.top_ranked_rows(typed_demand(spark, folder))


TOP_RANKED_ROWS_SQL = TYPED_DEMAND_SQL + """
, top AS (
  SELECT datetime, num_orders FROM valid
  ORDER BY num_orders DESC NULLS LAST, datetime ASC LIMIT 10)
SELECT datetime, num_orders,
       CAST(RANK() OVER (ORDER BY num_orders DESC NULLS LAST) AS INTEGER) AS rank
FROM top ORDER BY rank, datetime
"""


def moving_average_prev3(spark: SparkSession, folder: str) -> DataFrame:
    """Each report with the mean of the three preceding reports of its zone."""
    out = moving_average(typed_demand(spark, folder), window_size=3)
    return out.select("zone_id", "datetime", "num_orders", "rolling_avg_prev_3")


MOVING_AVERAGE_PREV3_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, datetime, num_orders,
       AVG(num_orders) OVER (PARTITION BY zone_id
                             ORDER BY datetime, num_orders ASC NULLS FIRST
                             ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_avg_prev_3
FROM valid
"""


def zone_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total orders and reports per zone and calendar day."""
    return D.zone_daily_totals(typed_demand(spark, folder))


ZONE_DAILY_TOTALS_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
       CAST(SUM(num_orders) AS BIGINT) AS total_orders, COUNT(*) AS reports
FROM valid GROUP BY 1, 2
"""


def zone_hourly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's reports resampled to hourly totals."""
    return D.zone_hourly_totals(typed_demand(spark, folder))


ZONE_HOURLY_TOTALS_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, date_trunc('hour', datetime) AS hour,
       CAST(SUM(num_orders) AS BIGINT) AS total_orders, COUNT(*) AS reports
FROM valid GROUP BY 1, 2
"""


def zone_weekday_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders per report per zone, weekday and hour of day."""
    return D.zone_weekday_hour_profile(typed_demand(spark, folder))


ZONE_WEEKDAY_HOUR_PROFILE_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, CAST(isodow(datetime) AS INTEGER) AS day_of_week,
       CAST(hour(datetime) AS INTEGER) AS hour_of_day, AVG(num_orders) AS avg_orders
FROM valid GROUP BY 1, 2, 3
"""


def zone_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean orders per report for each zone and weekday (Monday 1 to Sunday 7)."""
    return typed_demand(spark, folder).groupBy("zone_id", iso_weekday("datetime").alias("day_of_week")).agg(
        F.avg("num_orders").alias("avg_orders"))


ZONE_WEEKDAY_PROFILE_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, CAST(isodow(datetime) AS INTEGER) AS day_of_week, AVG(num_orders) AS avg_orders
FROM valid GROUP BY 1, 2
"""


def zone_top_ranked(spark: SparkSession, folder: str) -> DataFrame:
    """The ten busiest reports of every zone, with ranks."""
    return D.zone_top_ranked(typed_demand(spark, folder))


ZONE_TOP_RANKED_SQL = TYPED_DEMAND_SQL + """
, numbered AS (
  SELECT zone_id, datetime, num_orders,
         ROW_NUMBER() OVER (PARTITION BY zone_id ORDER BY num_orders DESC, datetime) AS rn,
         CAST(RANK() OVER (PARTITION BY zone_id ORDER BY num_orders DESC) AS INTEGER) AS rank
  FROM valid WHERE num_orders IS NOT NULL)
SELECT zone_id, datetime, num_orders, rank FROM numbered WHERE rn <= 10
"""


def zone_peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """Zone days above 1.5 times the zone's mean daily total."""
    return D.zone_peak_days(typed_demand(spark, folder))


ZONE_PEAK_DAYS_SQL = TYPED_DEMAND_SQL + """
, daily AS (
  SELECT zone_id, CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
         CAST(SUM(num_orders) AS BIGINT) AS total_orders
  FROM valid GROUP BY 1, 2),
th AS (SELECT *, 1.5 * AVG(total_orders) OVER (PARTITION BY zone_id) AS threshold FROM daily)
SELECT zone_id, day, total_orders, threshold FROM th WHERE total_orders > threshold
"""


def zone_last_day_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's reports from the 24 hours before its own latest report."""
    return D.zone_last_day_rows(typed_demand(spark, folder))


ZONE_LAST_DAY_ROWS_SQL = TYPED_DEMAND_SQL + """
SELECT v.zone_id, v.datetime, v.num_orders FROM valid v
JOIN (SELECT zone_id, MAX(datetime) AS latest FROM valid GROUP BY 1) m USING (zone_id)
WHERE v.datetime > m.latest - INTERVAL 24 HOUR
"""


def zone_daily_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each zone's daily totals with the change from its previous day with data."""
    return D.zone_daily_change(typed_demand(spark, folder))


ZONE_DAILY_CHANGE_SQL = TYPED_DEMAND_SQL + """
, daily AS (
  SELECT zone_id, CAST(CAST(datetime AS DATE) AS TIMESTAMP) AS day,
         CAST(SUM(num_orders) AS BIGINT) AS total_orders
  FROM valid GROUP BY 1, 2)
SELECT zone_id, day, total_orders,
       total_orders - LAG(total_orders) OVER (PARTITION BY zone_id ORDER BY day)
         AS diff_with_prev_day
FROM daily
"""


def zone_time_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Holes in each zone series: consecutive distinct report times over an hour apart."""
    return D.zone_time_gaps(typed_demand(spark, folder))


ZONE_TIME_GAPS_SQL = TYPED_DEMAND_SQL + """
, times AS (SELECT DISTINCT zone_id, datetime FROM valid),
pairs AS (
  SELECT zone_id, LAG(datetime) OVER (PARTITION BY zone_id ORDER BY datetime) AS gap_start,
         datetime AS gap_end FROM times)
SELECT zone_id, gap_start, gap_end,
       CAST(date_diff('second', gap_start, gap_end) AS BIGINT) AS gap_seconds
FROM pairs WHERE gap_start IS NOT NULL AND date_diff('second', gap_start, gap_end) > 3600
"""


def demand_repeated_reports(spark: SparkSession, folder: str) -> DataFrame:
    """(zone, interval) pairs reported more than once and whether they disagree."""
    return D.repeated_reports(typed_demand(spark, folder))


DEMAND_REPEATED_REPORTS_SQL = TYPED_DEMAND_SQL + """
, latest AS (
  SELECT zone_id, datetime, MAX(received_at) AS at FROM valid GROUP BY 1, 2),
at_latest AS (
  SELECT v.zone_id, v.datetime,
         CASE WHEN COUNT(DISTINCT v.num_orders) = 1 AND COUNT(*) = COUNT(v.num_orders)
              THEN MIN(v.num_orders) END AS last_num_orders
  FROM valid v JOIN latest l
    ON v.zone_id = l.zone_id AND v.datetime = l.datetime AND v.received_at = l.at
  GROUP BY 1, 2)
SELECT g.zone_id, g.datetime, g.reports, g.distinct_counts, a.last_num_orders
FROM (SELECT zone_id, datetime, COUNT(*) AS reports,
             COUNT(DISTINCT num_orders) + MAX(CASE WHEN num_orders IS NULL THEN 1 ELSE 0 END)
               AS distinct_counts
      FROM valid GROUP BY 1, 2 HAVING COUNT(*) >= 2) g
JOIN at_latest a USING (zone_id, datetime)
"""


def demand_latest_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per zone and interval, the most recently received report."""
    return D.latest_reports(typed_demand(spark, folder))


DEMAND_LATEST_REPORT_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, datetime,
       arg_max(num_orders, (received_at, COALESCE(num_orders, -2147483648))) AS num_orders,
       MAX(received_at) AS received_at, COUNT(*) AS reports
FROM valid GROUP BY 1, 2
"""


def demand_zone_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-zone health profile of the feed."""
    return D.zone_summary(taxi_demand(spark, folder))


DEMAND_ZONE_SUMMARY_SQL = PARSED_DEMAND_SQL + """
SELECT zone_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE ts IS NULL) AS bad_times,
       COUNT(*) FILTER (WHERE num_orders IS NULL) AS null_counts,
       MIN(ts) AS first_time, MAX(ts) AS last_time,
       COUNT(*) - COUNT(DISTINCT {'t': datetime, 'n': num_orders}) AS repeated,
       COUNT(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 7200 SECOND) AS late
FROM parsed
GROUP BY 1
"""


def demand_timestamp_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Reports whose time text does not parse, with their other columns unchanged."""
    return D.quarantined_reports(taxi_demand(spark, folder))


DEMAND_TIMESTAMP_QUARANTINE_SQL = PARSED_DEMAND_SQL + """
SELECT zone_id, datetime, num_orders, received_at FROM parsed WHERE ts IS NULL
"""


def calendar_features(spark: SparkSession, folder: str) -> DataFrame:
    """Month, day of month and day of week (Sunday 1) of every valid report."""
    from kestrel.operators.features import add_calendar_features
    return add_calendar_features(typed_demand(spark, folder)).select(
        "zone_id", "datetime", "num_orders", "month", "day", "day_of_week")


CALENDAR_FEATURES_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, datetime, num_orders, CAST(month(datetime) AS INTEGER) AS month,
       CAST(day(datetime) AS INTEGER) AS day, CAST(dayofweek(datetime) + 1 AS INTEGER) AS day_of_week
FROM valid
"""


def hourly_orders_quantiles_approx(spark: SparkSession, folder: str,
                                   accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of orders per report for each hour.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a busy
    hour is never gathered whole; rank error is at most ``1/accuracy`` of the rows.
    """
    typed = typed_demand(spark, folder).where(F.col("num_orders").isNotNull())
    q = F.percentile_approx("num_orders", [0.5, 0.9, 0.99], accuracy)
    return (typed.groupBy(F.hour("datetime").alias("hour_of_day"))
            .agg(F.count(F.lit(1)).alias("reports"), q.alias("_q"))
            .select("hour_of_day", "reports",
                    F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"),
                    F.col("_q")[2].cast("int").alias("p99")))


def late_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Reports received more than two hours after their interval start (batch form)."""
    return D.late_reports(typed_demand(spark, folder))


def typed_with_day(raw: DataFrame) -> DataFrame:
    """Typed reports plus ``day``, the date of ``datetime`` (the table's partition column)."""
    return D.typed_reports(raw).withColumn("day", F.to_date("datetime"))


def demand_ingest_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Valid reports typed for the partitioned report table, with their day."""
    return typed_with_day(taxi_demand(spark, folder))


DEMAND_INGEST_TYPED_SQL = TYPED_DEMAND_SQL + """
SELECT zone_id, datetime, num_orders, received_at, CAST(datetime AS DATE) AS day FROM valid
"""


def run_demand_ingest(spark: SparkSession, input_csv: str, table: str, quarantine: str) -> dict:
    """Load raw report CSV files into a table partitioned by load and day, quarantining bad times.

    A load is named after the input path.  Loading the same files again replaces all its rows,
    also those that corrected files no longer hold, and other loads stay.
    """
    load = hashlib.md5(input_csv.encode()).hexdigest()
    raw = read_demand_csv(spark, input_csv)
    (typed_with_day(raw).repartition("day", F.pmod(F.xxhash64("zone_id"), F.lit(4)))
     .write.mode("overwrite").partitionBy("day").parquet(f"{table}/load={load}"))
    D.quarantined_reports(raw).write.mode("overwrite").parquet(f"{quarantine}/load={load}")
    return {"table": table, "quarantine": quarantine}


def run_demand_merge(raw: DataFrame, table: str, load: str) -> None:
    """Merge new reports into the table of latest reports, keyed by zone and interval, and count them.

    ``load`` names the delivery; one that was merged before changes nothing.
    """
    merge_rows(D.latest_reports(D.typed_reports(raw)), table, keys=["zone_id", "datetime"],
               order=["received_at", "num_orders"], sums=["reports"], load=load)
