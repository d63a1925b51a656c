"""Forecasting features kept current while reports arrive, in any order and however late.

Three keyed tables lie side by side: ``reports`` holds the latest report of each zone and interval, ``days`` counts
them per zone and day, and ``features`` is the result.  The small day table tells which days lie within reach of a
batch, so a batch computes and rewrites the features of those days only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.calendar import day_start
from kestrel.operators.demand import typed_reports
from kestrel.operators.features import demand_features
from kestrel.operators.series import POSITION
from kestrel.session import stored
from kestrel.sources.keyed import create_table, merge_rows, read_merged

LOOKBACK = 5
ZONE_DAY = ["zone_id", "day"]
INTERVAL = ["zone_id", "datetime"]


def days_in_reach(days: DataFrame, touched: DataFrame, lookback: int = LOOKBACK) -> DataFrame:
    """Days that hold a row whose features read a ``touched`` day (``changed``), and the days these rows look back to.

    ``days`` has the number of ``reports`` per zone and day.  Both answers follow from running counts over it.
    """
    forward = Window.partitionBy("zone_id").orderBy("day")
    end = F.sum("reports").over(forward)
    placed = (days.join(touched.select(*ZONE_DAY, F.lit(True).alias("touched")), ZONE_DAY, "left")
              .select(*ZONE_DAY, "touched", (end - F.col("reports")).alias("first"), end.alias("end")))
    touched_end = F.max(F.when(F.col("touched"), F.col("end"))).over(forward)
    marked = placed.withColumn("changed", F.coalesce(F.col("first") < touched_end + lookback, F.lit(False)))
    changed_first = F.min(F.when(F.col("changed"), F.col("first"))).over(
        Window.partitionBy("zone_id").orderBy(F.desc("day")))
    return (marked.withColumn("read", F.col("end") > changed_first - lookback)
            .where("read").select(*ZONE_DAY, "changed"))


def _features(reports: DataFrame) -> DataFrame:
    return demand_features(reports, max_lag=LOOKBACK).drop(POSITION)


def create_features(spark: SparkSession, table: str) -> None:
    """Begin an empty feature table, so that it can be read before the first batch."""
    reports = spark.createDataFrame([], "zone_id long, datetime timestamp_ntz, num_orders int")
    create_table(spark, f"{table}/features", _features(reports).withColumn("batch_id", F.lit(0).cast("long")).schema,
                 INTERVAL, ["batch_id"])


def merge_features(batch: DataFrame, table: str, batch_id: int) -> None:
    """Take a batch of raw reports into the feature table; repeating the last batch changes nothing.

    Rows without a zone or a valid time are left out.
    """
    spark, number = batch.sparkSession, F.lit(batch_id).cast("long").alias("batch_id")
    new = stored(typed_reports(batch).where("zone_id is not null").select(
        "zone_id", day_start("datetime").alias("day"), "datetime", "num_orders", "received_at"), "reports")
    if new.isEmpty():
        return
    merge_rows(new, f"{table}/reports", [*ZONE_DAY, "datetime"], ["received_at"])
    reports, touched = read_merged(spark, f"{table}/reports"), new.select(*ZONE_DAY).distinct()
    counts = reports.join(touched, ZONE_DAY, "left_semi").groupBy(*ZONE_DAY).agg(F.count(F.lit(1)).alias("reports"))
    merge_rows(counts.select("*", number), f"{table}/days", ZONE_DAY, ["batch_id"])

    reach = stored(days_in_reach(read_merged(spark, f"{table}/days"), touched), "days")
    # the bounds reach the scan, where they skip files and row groups of other times
    near = reports.where(F.col("day").between(reach.select(F.min("day")).scalar(), reach.select(F.max("day")).scalar()))
    rows = near.join(reach, ZONE_DAY, "left_semi").select(*INTERVAL, "num_orders")
    changed = reach.where("changed").select("zone_id", "day")
    found = (_features(rows).withColumn("day_start", day_start("datetime"))
             .join(changed.withColumnRenamed("day", "day_start"), ["zone_id", "day_start"], "left_semi").drop("day_start"))
    merge_rows(found.select("*", number), f"{table}/features", INTERVAL, ["batch_id"])


def current_features(spark: SparkSession, table: str) -> DataFrame:
    """One row of features per zone and interval, as of the last batch."""
    return read_merged(spark, f"{table}/features").drop("batch_id")
