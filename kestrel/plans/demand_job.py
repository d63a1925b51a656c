"""The demand forecasting job: features per zone series, chronological split, scaling.

Rows whose ``datetime`` does not parse are dropped; every other report is kept,
repeats included.  A series is one zone ordered by time, then by count with nulls
first.  Features are computed before the split, so a held-out row's lags hold the
actual earlier values (one-step-ahead evaluation).

``run_demand_job`` is the end-to-end batch job from a CSV file to ``train.csv``,
``test.csv`` and a saved scaler; the ``(spark, folder)`` functions are its
intermediate results over a table folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.forest import Forest, forest_prediction, load_forest
from kestrel.operators import features as FT
from kestrel.functions.calendar import hour_start
from kestrel.operators.demand import SERIES_KEY, latest_reports, series_order, typed_reports, with_series_position
from kestrel.operators.effects import feature_effects
from kestrel.operators.forecast import forecast_ahead, horizon_errors
from kestrel.operators.known_features import features_as_known
from kestrel.operators.series import POSITION, SERIES_SIZE
from kestrel.operators.scaling import ScalerModel, fit_scaler
from kestrel.operators.split import label_split, remainder_distinct, split_series
from kestrel.plans.demand_reports import TYPED_DEMAND_SQL, typed_demand
from kestrel.session import stored
from kestrel.sources.csv import publish_single_csv, read_series_csv
from kestrel.sources.models import save_scaler
from kestrel.sources.schemas import as_schema, infer_types, load_types, numeric_columns, read_text_csv, save_types
from kestrel.sources.tables import forest_nodes

FEATURES = FT.feature_names(5)
TARGET = "num_orders"
TEST_FRACTION = 0.1

# Demand rows with their series position, size and features (DuckDB).
SERIES_FEATURES_SQL = TYPED_DEMAND_SQL + """
, pos AS (
  SELECT *, ROW_NUMBER() OVER s - 1 AS pos, COUNT(*) OVER (PARTITION BY zone_id) AS n,
         COALESCE(LAG(num_orders, 1) OVER s, 0) AS lag_1,
         COALESCE(LAG(num_orders, 2) OVER s, 0) AS lag_2,
         COALESCE(LAG(num_orders, 3) OVER s, 0) AS lag_3,
         COALESCE(LAG(num_orders, 4) OVER s, 0) AS lag_4,
         COALESCE(LAG(num_orders, 5) OVER s, 0) AS lag_5,
         COALESCE(AVG(COALESCE(num_orders, 0)) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
                  0.0) AS rolling_mean,
         AVG(num_orders) OVER (s ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rolling_raw
  FROM valid
  WINDOW s AS (PARTITION BY zone_id ORDER BY datetime, num_orders ASC NULLS FIRST)),
feat AS (
  SELECT zone_id, datetime, COALESCE(num_orders, 0) AS num_orders, num_orders AS raw_orders,
         CAST(month(datetime) AS INTEGER) AS month, CAST(day(datetime) AS INTEGER) AS day,
         CAST(dayofweek(datetime) + 1 AS INTEGER) AS day_of_week,
         lag_1, lag_2, lag_3, lag_4, lag_5, rolling_mean, rolling_raw,
         CASE WHEN pos >= n - floor(n * 0.1) THEN 'test' ELSE 'train' END AS split
  FROM pos)
"""


def demand_feature_table(typed: DataFrame, test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Typed reports with the nine features (filled count as ``num_orders``) and ``split``."""
    positioned = with_series_position(typed)
    feats = FT.demand_features(typed, positioned=positioned)
    return label_split(feats, test_fraction).drop(POSITION, SERIES_SIZE)


def _feature_table(spark: SparkSession, folder: str) -> DataFrame:
    return demand_feature_table(typed_demand(spark, folder))


def fit_demand_scaler(table: DataFrame) -> ScalerModel:
    """Fit the z-score scaler on the training rows only.

    Features are all numeric columns but the zone and the count, in the table's order: new columns need no new code.
    """
    names = numeric_columns(table.schema, besides=["zone_id", TARGET])
    return fit_scaler(table.where(F.col("split") == "train"), names, center=True)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Counts one to five rows back in each zone series, nulls filled with 0."""
    out = FT.lag_features(typed_demand(spark, folder), max_lag=5)
    return out.select("zone_id", "datetime", TARGET, *FT.lag_names(5))


LAG_FEATURES_SQL = SERIES_FEATURES_SQL + """
SELECT zone_id, datetime, num_orders, lag_1, lag_2, lag_3, lag_4, lag_5 FROM feat
"""


def rolling_mean_features(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the non-null counts among the three previous rows of each zone series."""
    out = FT.rolling_mean_features(typed_demand(spark, folder), window_size=3)
    return out.select("zone_id", "datetime", TARGET, "rolling_mean")


ROLLING_MEAN_FEATURES_SQL = SERIES_FEATURES_SQL + """
SELECT zone_id, datetime, num_orders, COALESCE(rolling_raw, 0.0) AS rolling_mean FROM feat
"""


def demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar, lag and rolling-mean features of every valid report."""
    out = FT.demand_features(typed_demand(spark, folder))
    return out.select("zone_id", "datetime", TARGET, *FEATURES)


DEMAND_FEATURES_SQL = SERIES_FEATURES_SQL + """
SELECT zone_id, datetime, num_orders, month, day, day_of_week,
       lag_1, lag_2, lag_3, lag_4, lag_5, rolling_mean FROM feat
"""


def temporal_split(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid report labelled 'train' or 'test': the last tenth of every zone series is test."""
    typed = typed_demand(spark, folder).select("zone_id", "datetime", TARGET)
    return split_series(typed, SERIES_KEY, series_order(), hour_start("datetime"), TEST_FRACTION)


TEMPORAL_SPLIT_SQL = SERIES_FEATURES_SQL + """
SELECT zone_id, datetime, raw_orders AS num_orders, split FROM feat
"""


def split_remainder_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (zone, time, count) rows never seen among the training rows."""
    labelled = temporal_split(spark, folder)
    cols = ["zone_id", "datetime", TARGET]
    return remainder_distinct(labelled, labelled.where(F.col("split") == "train"), cols)


SPLIT_REMAINDER_DISTINCT_SQL = SERIES_FEATURES_SQL + """
SELECT zone_id, datetime, raw_orders AS num_orders FROM feat
EXCEPT
SELECT zone_id, datetime, raw_orders FROM feat WHERE split = 'train'
"""


def demand_scaler_params(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of the nine features over the training rows, in order."""
    return fit_demand_scaler(_feature_table(spark, folder)).params(spark)


DEMAND_SCALER_PARAMS_SQL = SERIES_FEATURES_SQL + """
SELECT * FROM (
  SELECT 1 AS position, 'month' AS feature, AVG(month) AS mean, STDDEV_SAMP(month) AS sd FROM feat WHERE split = 'train'
  UNION ALL SELECT 2, 'day', AVG(day), STDDEV_SAMP(day) FROM feat WHERE split = 'train'
  UNION ALL SELECT 3, 'day_of_week', AVG(day_of_week), STDDEV_SAMP(day_of_week) FROM feat WHERE split = 'train'
  UNION ALL SELECT 4, 'lag_1', AVG(lag_1), STDDEV_SAMP(lag_1) FROM feat WHERE split = 'train'
  UNION ALL SELECT 5, 'lag_2', AVG(lag_2), STDDEV_SAMP(lag_2) FROM feat WHERE split = 'train'
  UNION ALL SELECT 6, 'lag_3', AVG(lag_3), STDDEV_SAMP(lag_3) FROM feat WHERE split = 'train'
  UNION ALL SELECT 7, 'lag_4', AVG(lag_4), STDDEV_SAMP(lag_4) FROM feat WHERE split = 'train'
  UNION ALL SELECT 8, 'lag_5', AVG(lag_5), STDDEV_SAMP(lag_5) FROM feat WHERE split = 'train'
  UNION ALL SELECT 9, 'rolling_mean', AVG(rolling_mean), STDDEV_SAMP(rolling_mean) FROM feat WHERE split = 'train')
"""


def scaled_split(table: DataFrame, scaler: ScalerModel) -> DataFrame:
    """split, zone_id, datetime, the scaled features, then the filled count."""
    return scaler.transform(table, keep=["split", "zone_id", "datetime"], after=[TARGET])


def stored_features(spark: SparkSession, folder: str) -> DataFrame:
    """Unscaled features of both sets, stored once for the fit and the result."""
    return stored(_feature_table(spark, folder).select("split", "zone_id", "datetime", *FEATURES, TARGET), "features")


def demand_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Both sets of the demand job in one table, labelled by ``split``."""
    table = stored_features(spark, folder)
    return scaled_split(table, fit_demand_scaler(table))


def _scaled_sql(name: str) -> str:
    return (f"CASE WHEN s.{name}_sd IS NULL OR s.{name}_sd = 0 THEN 0.0 "
            f"ELSE (f.{name} - s.{name}_mean) / s.{name}_sd END AS {name}_scaled")


DEMAND_TRAIN_TEST_SQL = SERIES_FEATURES_SQL + """
, stats AS (SELECT """ + ", ".join(
    f"AVG({n}) AS {n}_mean, STDDEV_SAMP({n}) AS {n}_sd" for n in FEATURES) + """
  FROM feat WHERE split = 'train')
SELECT f.split, f.zone_id, f.datetime, """ + ", ".join(_scaled_sql(n) for n in FEATURES) + """,
       f.num_orders
FROM feat f CROSS JOIN stats s
"""


def city_hourly_train_test(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled train and test rows for the whole city's hourly orders, as one series.

    Repeated reports of a zone and interval count once, by the latest one received.
    """
    reports = latest_reports(typed_demand(spark, folder))
    hours = reports.groupBy(hour_start("datetime").alias("datetime")).agg(
        F.coalesce(F.sum(F.col("num_orders").cast("long")), F.lit(0)).alias(TARGET))
    table = demand_feature_table(hours.withColumn("zone_id", F.lit(0).cast("long")))
    scaled = fit_demand_scaler(table).transform(table, keep=["split", "datetime"], after=[TARGET])
    return scaled.withColumnsRenamed({"datetime": "hour", TARGET: "total_orders"})


def _forest(spark: SparkSession, folder: str) -> Forest:
    return load_forest(forest_nodes(spark, folder))


def forecast_batch_predict(spark: SparkSession, folder: str) -> DataFrame:
    """The stored forest's prediction for every demand feature row."""
    forest = _forest(spark, folder)
    feats = demand_features(spark, folder)
    return feats.select("zone_id", "datetime", TARGET,
                        forest_prediction(forest).alias("prediction"))


def demand_forecast_ahead(spark: SparkSession, folder: str) -> DataFrame:
    """Every zone's next 24 reports by the stored forest, from the latest report of each interval."""
    return forecast_ahead(latest_reports(typed_demand(spark, folder)), _forest(spark, folder), steps=24)


def demand_horizon_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How the stored forest's 24-step forecasts lose accuracy with distance, replayed from every past day."""
    return horizon_errors(latest_reports(typed_demand(spark, folder)), _forest(spark, folder), steps=24)


def forecast_feature_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Mean forecast over all demand rows when one feature is set to each value at which the stored forest splits."""
    return feature_effects(demand_features(spark, folder), _forest(spark, folder))


def demand_features_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Training features made of only those reports that had arrived when each interval began."""
    return features_as_known(typed_demand(spark, folder))


def forecast_error_eval(spark: SparkSession, folder: str) -> DataFrame:
    """One-step error of the stored forest on held-out rows, per zone and overall.

    The naive forecast is the previous value (``lag_1``).  ``rollup`` adds the row with
    a null zone over all test rows in the same aggregation.
    """
    forest = _forest(spark, folder)
    test = _feature_table(spark, folder).where(F.col("split") == "test")
    err = test.select(
        "zone_id",
        (forest_prediction(forest) - F.col(TARGET)).alias("e"),
        (F.col("lag_1") - F.col(TARGET)).alias("naive_e"))
    return err.rollup("zone_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs("e")).alias("mae"),
        F.sqrt(F.avg(F.col("e") * F.col("e"))).alias("rmse"),
        F.avg(F.abs("naive_e")).alias("naive_mae"))


SERIES_ORDER = ["zone_id", "datetime", TARGET]


def run_demand_job(spark: SparkSession, input_csv: str, output_folder: str,
                   test_fraction: float = TEST_FRACTION, time_column: str = "datetime",
                   count_column: str = "num_orders",
                   zone_column: str | None = "zone_id", schema_folder: str | None = None) -> dict[str, str]:
    """CSV of demand reports -> ``train.csv``, ``test.csv``, the inferred schema and a saved scaler.

    Reads the time ('yyyy-MM-dd HH:mm:ss' text), the count and the zone from the
    columns of these names (no zone column: all rows are one series), builds features before splitting, fits the scaler on train, saves it with
    feature names and order under ``scaler/`` (replacing only that folder) and
    publishes each set as one named CSV without split, zone and time columns.
    Every other numeric column of the files becomes a feature too, nulls as 0.  Types are inferred and saved
    under ``schema/``; ``schema_folder`` names such a folder of an earlier run to take them from instead.
    The feature table is persisted for the fit and the two writes.
    """
    out = output_folder.rstrip("/")
    types = load_types(spark, schema_folder) if schema_folder else load_types(
        spark, save_types(infer_types(read_text_csv(spark, input_csv)), f"{out}/schema"))
    schema = as_schema(types)
    others = numeric_columns(schema, besides=[time_column, count_column, zone_column])
    if clash := sorted({"zone_id", "datetime", TARGET, "split", *FEATURES} & set(others)):
        raise ValueError(f"columns named like the job's own: {', '.join(clash)}")
    reports = read_series_csv(spark, input_csv, time_column, count_column, zone_column, [schema[name] for name in others])
    typed = typed_reports(reports.fillna(0, subset=others) if others else reports)
    table = demand_feature_table(typed, test_fraction).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_demand_scaler(table)
        save_scaler(spark, scaler, f"{out}/scaler")
        scaled = scaled_split(table, scaler)
        paths = {}
        for name in ("train", "test"):
            rows = scaled.where(F.col("split") == name).drop("split")
            paths[name] = publish_single_csv(rows, f"{out}/{name}.csv", order=SERIES_ORDER,
                                             drop=["zone_id", "datetime"])
        paths |= {"scaler": f"{out}/scaler", "schema": schema_folder or f"{out}/schema"}
        return paths
    finally:
        table.unpersist()
