"""The listings job and its reports: cast, filter, fill, scale, profile, publish.

Cleaning (in order): Price > 100, 1990 <= RegistrationYear <= 2022,
10 < Power < 500, then Mileage and RegistrationMonth present; a null fails its
rule.  Category nulls become 'unknown'.  The job scales RegistrationYear, Power,
Mileage and RegistrationMonth by their sample deviation over the kept rows
(``center=False``); the local variant also subtracts the mean (``center=True``).

``run_listings_job`` and ``run_listings_local`` are the end-to-end CSV jobs; the
``(spark, folder)`` functions return their results and profiles over a table folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.parsing import parse_timestamp
from kestrel.operators import listings as L
from kestrel.operators import profiling as P
from kestrel.operators.scaling import ScalerModel, fit_scaler
from kestrel.session import scratch_path, stored
from kestrel.sources.csv import publish_single_csv, read_listings_csv, read_published_csv
from kestrel.sources.csv import write_csv
from kestrel.sources.keyed import create_table, merge_rows, read_merged
from kestrel.sources.models import save_scaler
from kestrel.sources.schemas import NUMERIC, data_type, infer_types
from kestrel.sources.tables import CAR_LISTINGS_SCHEMA, car_listings

# Listings with parsed numbers and the cleaning verdict (DuckDB).
PARSED_LISTINGS_SQL = """
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(Price), '[+-]?[0-9]+(\\.[0-9]+)?')
         THEN CAST(trim(Price) AS DOUBLE) END AS p_price,
    CASE WHEN regexp_full_match(trim(RegistrationYear), '[+-]?[0-9]+(\\.[0-9]+)?')
              AND abs(CAST(trim(RegistrationYear) AS DOUBLE)) < 2147483648
         THEN CAST(trunc(CAST(trim(RegistrationYear) AS DOUBLE)) AS INTEGER) END AS p_year,
    CASE WHEN regexp_full_match(trim(Power), '[+-]?[0-9]+(\\.[0-9]+)?')
              AND abs(CAST(trim(Power) AS DOUBLE)) < 2147483648
         THEN CAST(trunc(CAST(trim(Power) AS DOUBLE)) AS INTEGER) END AS p_power,
    CASE WHEN regexp_full_match(trim(Mileage), '[+-]?[0-9]+(\\.[0-9]+)?')
              AND abs(CAST(trim(Mileage) AS DOUBLE)) < 2147483648
         THEN CAST(trunc(CAST(trim(Mileage) AS DOUBLE)) AS INTEGER) END AS p_mileage,
    CASE WHEN regexp_full_match(trim(RegistrationMonth), '[+-]?[0-9]+(\\.[0-9]+)?')
              AND abs(CAST(trim(RegistrationMonth) AS DOUBLE)) < 2147483648
         THEN CAST(trunc(CAST(trim(RegistrationMonth) AS DOUBLE)) AS INTEGER) END AS p_month
  FROM car_listings),
checked AS (
  SELECT *,
    CASE WHEN NOT COALESCE(p_price > 100, false) THEN 'price'
         WHEN NOT COALESCE(p_year BETWEEN 1990 AND 2022, false) THEN 'year'
         WHEN NOT COALESCE(p_power > 10 AND p_power < 500, false) THEN 'power'
         WHEN p_mileage IS NULL OR p_month IS NULL THEN 'unscalable' END AS reason
  FROM parsed),
clean AS (
  SELECT listing_id, COALESCE(VehicleType, 'unknown') AS VehicleType,
         COALESCE(Gearbox, 'unknown') AS Gearbox, COALESCE(Model, 'unknown') AS Model,
         COALESCE(FuelType, 'unknown') AS FuelType, COALESCE(Brand, 'unknown') AS Brand,
         COALESCE(NotRepaired, 'unknown') AS NotRepaired, p_price AS Price,
         p_year AS RegistrationYear, p_power AS Power, p_mileage AS Mileage,
         p_month AS RegistrationMonth
  FROM checked WHERE reason IS NULL)
"""


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return car_listings(spark, folder)


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    """Typed, valid, filled listings with ``listing_id`` (before scaling)."""
    return L.clean_listings(_raw(spark, folder))


def fit_listings_scaler(clean: DataFrame, center: bool) -> ScalerModel:
    return fit_scaler(clean, L.SCALED_COLUMNS, center=center)


def scaled_listings(clean: DataFrame, scaler: ScalerModel) -> DataFrame:
    """The eleven output columns: categories, Price, four scaled numbers."""
    return scaler.transform(clean, keep=L.CATEGORY_COLUMNS + ["Price"])


def listings_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The raw listing text typed: Price as double, four integer columns."""
    return L.cast_listings(_raw(spark, folder)).select("listing_id", *L.NUMERIC_COLUMNS)


LISTINGS_CAST_SQL = PARSED_LISTINGS_SQL + """
SELECT listing_id, p_price AS Price, p_year AS RegistrationYear, p_power AS Power,
       p_mileage AS Mileage, p_month AS RegistrationMonth FROM parsed
"""


def listings_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of the five cast columns before filtering."""
    return P.describe(L.cast_listings(_raw(spark, folder)), L.NUMERIC_COLUMNS)


LISTINGS_DESCRIBE_SQL = PARSED_LISTINGS_SQL + """
SELECT * FROM (
""" + "\n  UNION ALL ".join(
    f"SELECT '{name}' AS column_name, COUNT({col}) AS non_null, AVG({col}) AS mean, "
    f"STDDEV_SAMP({col}) AS stddev, CAST(MIN({col}) AS DOUBLE) AS min, "
    f"CAST(MAX({col}) AS DOUBLE) AS max FROM parsed"
    for name, col in [("Price", "p_price"), ("RegistrationYear", "p_year"),
                      ("Power", "p_power"), ("Mileage", "p_mileage"),
                      ("RegistrationMonth", "p_month")]) + ")"


def _scaled_sql(center: bool) -> str:
    cols = []
    for c in L.SCALED_COLUMNS:
        num = f"({c} - s.{c}_mean)" if center else c
        cols.append(f"CASE WHEN s.{c}_sd IS NULL OR s.{c}_sd = 0 THEN 0.0 "
                    f"ELSE {num} / s.{c}_sd END AS {c}_scaled")
    stats = ", ".join(f"AVG({c}) AS {c}_mean, STDDEV_SAMP({c}) AS {c}_sd"
                      for c in L.SCALED_COLUMNS)
    return (PARSED_LISTINGS_SQL + f", stats AS (SELECT {stats} FROM clean)\n"
            f"SELECT VehicleType, Gearbox, Model, FuelType, Brand, NotRepaired, Price, "
            + ", ".join(cols) + " FROM clean CROSS JOIN stats s")


def listings_clean_scaled(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings with four columns scaled to unit variance (not centred)."""
    clean = clean_table(spark, folder)
    return scaled_listings(clean, fit_listings_scaler(clean, center=False))


LISTINGS_CLEAN_SCALED_SQL = _scaled_sql(center=False)


def listings_clean_centered(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned listings with four z-scored columns (the local variant)."""
    clean = clean_table(spark, folder)
    return scaled_listings(clean, fit_listings_scaler(clean, center=True))


LISTINGS_CLEAN_CENTERED_SQL = _scaled_sql(center=True)


def listings_encoded(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned, scaled listings as numbers only: each category text replaced by its code."""
    clean = clean_table(spark, folder)
    scaled = scaled_listings(clean, fit_listings_scaler(clean, center=False))
    return L.encode_categories(scaled, stored(L.category_codes(clean), "category-codes"))


LISTINGS_ENCODED_SQL = f"WITH scaled AS ({LISTINGS_CLEAN_SCALED_SQL})\n" + "".join(
    f", {c}_codes AS (SELECT {c}, CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, {c}) - 1 AS INTEGER) AS {c}_code "
    f"FROM scaled GROUP BY {c})\n" for c in L.CATEGORY_COLUMNS) + (
    "SELECT " + ", ".join(f"{c}_code" for c in L.CATEGORY_COLUMNS) + ", Price, "
    + ", ".join(f"{c}_scaled" for c in L.SCALED_COLUMNS) + " FROM scaled"
    + "".join(f" JOIN {c}_codes USING ({c})" for c in L.CATEGORY_COLUMNS))


def listings_scaler_params(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample deviation of the four scaled columns over the kept rows."""
    return fit_listings_scaler(clean_table(spark, folder), center=False).params(spark)


LISTINGS_SCALER_PARAMS_SQL = PARSED_LISTINGS_SQL + """
SELECT * FROM (
  SELECT 1 AS position, 'RegistrationYear' AS feature, AVG(RegistrationYear) AS mean, STDDEV_SAMP(RegistrationYear) AS sd FROM clean
  UNION ALL SELECT 2, 'Power', AVG(Power), STDDEV_SAMP(Power) FROM clean
  UNION ALL SELECT 3, 'Mileage', AVG(Mileage), STDDEV_SAMP(Mileage) FROM clean
  UNION ALL SELECT 4, 'RegistrationMonth', AVG(RegistrationMonth), STDDEV_SAMP(RegistrationMonth) FROM clean)
"""


def category_non_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null and 'unknown' counts of each category column after cleaning."""
    return P.non_null_counts(clean_table(spark, folder), L.CATEGORY_COLUMNS, marker=L.UNKNOWN)


CATEGORY_NON_NULL_COUNTS_SQL = PARSED_LISTINGS_SQL + "SELECT * FROM (" + "\n UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, "
    f"COUNT(*) FILTER (WHERE {c} = 'unknown') AS unknown FROM clean"
    for c in L.CATEGORY_COLUMNS) + ")"


def listings_table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-null count of every column of the centred output."""
    return P.table_profile(listings_clean_centered(spark, folder))


def listings_stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows left after reading and after each cleaning rule."""
    return L.stage_counts(_raw(spark, folder))


LISTINGS_STAGE_COUNTS_SQL = PARSED_LISTINGS_SQL + """
SELECT * FROM (
  SELECT 1 AS step, 'read' AS name, COUNT(*) AS rows FROM checked
  UNION ALL SELECT 2, 'price_above_100', COUNT(*) FROM checked WHERE reason IS NULL OR reason <> 'price'
  UNION ALL SELECT 3, 'year_1990_2022', COUNT(*) FROM checked WHERE reason IS NULL OR reason NOT IN ('price', 'year')
  UNION ALL SELECT 4, 'power_10_500', COUNT(*) FROM checked WHERE reason IS NULL OR reason = 'unscalable'
  UNION ALL SELECT 5, 'scalable', COUNT(*) FROM checked WHERE reason IS NULL)
"""


def listings_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected rows with the first failed rule and their raw texts."""
    return L.quarantine_listings(_raw(spark, folder))


LISTINGS_QUARANTINE_SQL = PARSED_LISTINGS_SQL + """
SELECT listing_id, reason, Price, RegistrationYear, Power, Mileage, RegistrationMonth
FROM checked WHERE reason IS NOT NULL
"""


def price_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned prices in 50 equal-width bins."""
    return P.histogram(clean_table(spark, folder), "Price", bins=50)


def _histogram_sql(source: str, column: str) -> str:
    return f"""
, vals AS (SELECT {column} AS x FROM {source} WHERE isfinite({column})),
b0 AS (SELECT MIN(x) AS lo0, MAX(x) AS hi0 FROM vals),
b AS (SELECT CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0),
edges AS (SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 50.0) AS lower,
                 lo + (i + 1) * ((hi - lo) / 50.0) AS upper
          FROM b, range(50) t(i) WHERE lo IS NOT NULL)
SELECT e.bin, e.lower, e.upper,
       (SELECT COUNT(*) FROM vals v
        WHERE v.x >= e.lower AND (v.x < e.upper OR e.bin = 49)) AS count
FROM edges e
"""


PRICE_HISTOGRAM_SQL = PARSED_LISTINGS_SQL + _histogram_sql("clean", "Price")


def power_scaled_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Centred, scaled engine power in 50 equal-width bins."""
    return P.histogram(listings_clean_centered(spark, folder), "Power_scaled", bins=50)


def price_density(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density of cleaned prices on 200 points."""
    return P.kernel_density(clean_table(spark, folder), "Price", points=200, bins=50)


PRICE_DENSITY_SQL = PARSED_LISTINGS_SQL + """
, vals AS (SELECT Price AS x FROM clean WHERE isfinite(Price)),
st AS (SELECT COUNT(*) AS n, STDDEV_SAMP(x) AS s, MIN(x) AS lo, MAX(x) AS hi FROM vals),
pts AS (SELECT CAST(i AS INTEGER) AS point, lo + i * ((hi - lo) / 199.0) AS p,
               s * pow(n, -0.2) AS h, n, lo, hi
        FROM st, range(200) t(i) WHERE s > 0)
SELECT point, p AS x,
       SUM(exp(-0.5 * ((p - v.x) / h) * ((p - v.x) / h)) / sqrt(2 * pi())) / (n * h) AS density,
       SUM(exp(-0.5 * ((p - v.x) / h) * ((p - v.x) / h)) / sqrt(2 * pi())) / (n * h)
         * n * (hi - lo) / 50.0 AS scaled
FROM pts, vals v GROUP BY point, p, h, n, lo, hi
"""


def brand_price_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per brand: listings, mean, min, max and lower-median price of cleaned rows.

    The median is the smallest price with at least half the brand's rows at or below it.
    """
    clean = clean_table(spark, folder)
    stats = clean.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("listings"),
        F.avg("Price").alias("mean_price"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"))
    return stats.join(P.lower_median(clean, ["Brand"], "Price"), "Brand")


BRAND_PRICE_STATS_SQL = PARSED_LISTINGS_SQL + """
SELECT Brand, COUNT(*) AS listings, AVG(Price) AS mean_price, MIN(Price) AS min_price,
       MAX(Price) AS max_price, quantile_disc(Price, 0.5) AS median_price
FROM clean GROUP BY Brand
"""


def brand_model_depreciation(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of cleaned listings by brand, model and vehicle age when crawled."""
    age = F.year(parse_timestamp("DateCrawled")) - F.col("RegistrationYear")
    typed = L.cast_listings(_raw(spark, folder)).where(L.passes_all(L.typed_rule_checks()))
    return (L.fill_categories(typed, ["Brand", "Model"]).groupBy("Brand", "Model", age.alias("age"))
            .agg(F.count(F.lit(1)).alias("listings"), F.avg("Price").alias("mean_price")))


BRAND_MODEL_DEPRECIATION_SQL = PARSED_LISTINGS_SQL + """
SELECT COALESCE(Brand, 'unknown') AS Brand, COALESCE(Model, 'unknown') AS Model,
       CAST(year(CASE WHEN regexp_full_match(DateCrawled,
                '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
              THEN try_strptime(DateCrawled, '%Y-%m-%d %H:%M:%S') END) - p_year AS INTEGER) AS age,
       COUNT(*) AS listings, AVG(p_price) AS mean_price
FROM checked WHERE reason IS NULL GROUP BY 1, 2, 3
"""


def _current_valid(spark: SparkSession, folder: str) -> DataFrame:
    """The latest crawl of every advert, typed, where it passes cleaning; remaining ties go to the greatest texts."""
    latest = _raw(spark, folder).groupBy("listing_id").agg(F.max(F.struct(
        "DateCrawled", "Price", "LastSeen", "Model", "Brand", "RegistrationYear", "Power", "Mileage",
        "RegistrationMonth", "VehicleType", "Gearbox", "FuelType", "NotRepaired")).alias("row")).select("listing_id", "row.*")
    return L.cast_listings(latest).where(L.passes_all(L.typed_rule_checks()))


def listings_harmonised(spark: SparkSession, folder: str) -> DataFrame:
    """One clean row per current advert, with spellings of a category that differ in case, white space or composition merged."""
    return L.harmonise_categories(_current_valid(spark, folder)).select("listing_id", *L.CATEGORY_COLUMNS, *L.NUMERIC_COLUMNS)


def listings_price_check(spark: SparkSession, folder: str) -> DataFrame:
    """Each current advert's price against the median of adverts of its brand, model and year.

    An advert counts by its latest crawl alone, and only if that crawl passes cleaning.
    """
    keys = ["Brand", "Model", "RegistrationYear"]
    kept = L.fill_categories(_current_valid(spark, folder), ["Brand", "Model"]).select("listing_id", *keys, "Price")
    groups = kept.groupBy(*keys).agg(F.count(F.lit(1)).alias("comparables"))
    return (kept.join(groups, keys).join(P.lower_median(kept, keys, "Price"), keys)
            .select("listing_id", *keys, "Price", "comparables", "median_price",
                    (F.col("Price") / F.col("median_price")).alias("price_ratio")))


LISTINGS_PRICE_CHECK_SQL = PARSED_LISTINGS_SQL + """
, latest AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY DateCrawled DESC NULLS LAST,
           Price DESC NULLS LAST, LastSeen DESC NULLS LAST, Model DESC NULLS LAST,
           Brand DESC NULLS LAST, RegistrationYear DESC NULLS LAST, Power DESC NULLS LAST,
           Mileage DESC NULLS LAST, RegistrationMonth DESC NULLS LAST) AS rn
  FROM checked),
kept AS (
  SELECT listing_id, COALESCE(Brand, 'unknown') AS Brand, COALESCE(Model, 'unknown') AS Model,
         p_year AS RegistrationYear, p_price AS Price
  FROM latest WHERE rn = 1 AND reason IS NULL),
groups AS (
  SELECT Brand, Model, RegistrationYear, COUNT(*) AS comparables,
         quantile_disc(Price, 0.5) AS median_price
  FROM kept GROUP BY 1, 2, 3)
SELECT listing_id, Brand, Model, RegistrationYear, Price, comparables, median_price,
       Price / median_price AS price_ratio
FROM kept JOIN groups USING (Brand, Model, RegistrationYear)
"""


def brand_year_price(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cleaned price per brand and registration year."""
    return clean_table(spark, folder).groupBy("Brand", "RegistrationYear").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("Price").alias("mean_price"))


BRAND_YEAR_PRICE_SQL = PARSED_LISTINGS_SQL + """
SELECT Brand, RegistrationYear, COUNT(*) AS listings, AVG(Price) AS mean_price
FROM clean GROUP BY 1, 2
"""


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count and share of every value of each category column in the cleaned listings."""
    clean = clean_table(spark, folder)
    stack = ", ".join(f"'{c}', {c}" for c in L.CATEGORY_COLUMNS)
    pairs = clean.select(F.expr(f"stack({len(L.CATEGORY_COLUMNS)}, {stack}) AS (column_name, value)"))
    total = clean.select(F.count(F.lit(1))).scalar()
    return (pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("listings"))
            .withColumn("share", F.col("listings") / total))


CATEGORY_FREQUENCIES_SQL = PARSED_LISTINGS_SQL + """
, pairs AS (""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value FROM clean" for c in L.CATEGORY_COLUMNS) + """)
SELECT column_name, value, COUNT(*) AS listings,
       COUNT(*) / (SELECT COUNT(*) FROM clean) AS share
FROM pairs GROUP BY 1, 2
"""


def brand_price_quantiles_approx(spark: SparkSession, folder: str,
                                 accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per brand (rank error <= 1/accuracy)."""
    q = F.percentile_approx("Price", [0.1, 0.5, 0.9], accuracy)
    return (clean_table(spark, folder).groupBy("Brand")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("_q"))
            .select("Brand", "listings", F.col("_q")[0].alias("p10"),
                    F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90")))


def distinct_models_approx(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct model names per brand over all raw rows (HyperLogLog++)."""
    raw = _raw(spark, folder).where(F.col("Brand").isNotNull())
    return raw.groupBy("Brand").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("Model", rsd).alias("models"))


def frequent_models_approx(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """(Brand, Model) pairs making up at least ``support`` of the cleaned listings.

    Counts are exact (a partial aggregate per pair), which satisfies any
    frequent-items error bound; the threshold is a scalar subquery on the total.
    """
    clean = clean_table(spark, folder)
    total = clean.select(F.count(F.lit(1))).scalar()
    return (clean.groupBy("Brand", "Model").agg(F.count(F.lit(1)).alias("listings"))
            .where(F.col("listings") >= F.lit(support) * total))


FREQUENT_MODELS_APPROX_SQL = PARSED_LISTINGS_SQL + """
SELECT Brand, Model, COUNT(*) AS listings FROM clean GROUP BY 1, 2
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM clean)
"""


def listings_latest_crawl(spark: SparkSession, folder: str) -> DataFrame:
    """Current state of every advert: its latest crawled row and its distinct crawl count."""
    return L.latest_crawl(_raw(spark, folder))


LISTINGS_LATEST_CRAWL_SQL = """
WITH d AS (SELECT DISTINCT * FROM car_listings),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY DateCrawled DESC NULLS LAST,
           Price DESC NULLS LAST, LastSeen DESC NULLS LAST, Model DESC NULLS LAST,
           Brand DESC NULLS LAST) AS rn,
         COUNT(*) OVER (PARTITION BY listing_id) AS crawls
  FROM d)
SELECT listing_id, DateCrawled, Price, Brand, Model, LastSeen, crawls FROM ranked WHERE rn = 1
"""


CRAWL_ORDER = ["DateCrawled", "Price", "LastSeen", "Model", "Brand"]
CRAWL_KEYS = ["listing_id", "crawl"]


def _crawl_rows(raw: DataFrame) -> DataFrame:
    """One short row per crawl, with a hash that tells different ones of an advert apart."""
    return raw.select("listing_id", F.xxhash64(*raw.columns).alias("crawl"), *CRAWL_ORDER)


def create_adverts(spark: SparkSession, table: str) -> None:
    """Begin a table of current adverts."""
    create_table(spark, table, _crawl_rows(spark.createDataFrame([], CAR_LISTINGS_SCHEMA)).schema, CRAWL_KEYS, CRAWL_ORDER)


def run_listings_merge(raw: DataFrame, table: str) -> None:
    """Merge new crawls into the table of current adverts; crawls that it has change nothing."""
    merge_rows(_crawl_rows(raw), table, CRAWL_KEYS, CRAWL_ORDER)


def current_adverts(spark: SparkSession, table: str) -> DataFrame:
    """Per advert of a merged table: its latest crawl, as ``listings_latest_crawl`` picks it, and the number of distinct crawls."""
    latest = read_merged(spark, table).groupBy("listing_id").agg(
        F.max(F.struct(*CRAWL_ORDER)).alias("_latest"), F.count(F.lit(1)).alias("crawls"))
    return latest.select("listing_id", *[F.col(f"_latest.{c}").alias(c) for c in ["DateCrawled", "Price", "Brand", "Model", "LastSeen"]],
                         "crawls")


def listings_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Price changes of each advert between consecutive distinct crawls."""
    from kestrel.operators.series import lookback_window, with_position

    rows = _raw(spark, folder).distinct().select(
        "listing_id", "DateCrawled", L.parsed_numbers()["Price"].alias("price"))
    order = [F.col("DateCrawled").asc(), F.col("price").asc_nulls_first()]
    positioned = with_position(rows, ["listing_id"], order,
                               F.substring("DateCrawled", 1, 10), size_col=None)

    def prev(frame, w):
        return frame.withColumn("old_price", F.lag("price").over(w))

    paired = lookback_window(positioned, ["listing_id"], 1, prev)
    return (paired.where(F.col("old_price").isNotNull() & F.col("price").isNotNull()
                         & (F.col("old_price") != F.col("price")))
            .select("listing_id", F.col("DateCrawled").alias("crawled_at"), "old_price",
                    F.col("price").alias("new_price"),
                    (F.col("price") - F.col("old_price")).alias("change")))


LISTINGS_PRICE_CHANGES_SQL = PARSED_LISTINGS_SQL + """
, d AS (SELECT DISTINCT car_listings.* FROM car_listings),
p AS (SELECT listing_id, DateCrawled,
             CASE WHEN regexp_full_match(trim(Price), '[+-]?[0-9]+(\\.[0-9]+)?')
                  THEN CAST(trim(Price) AS DOUBLE) END AS price FROM d),
l AS (SELECT *, LAG(price) OVER (PARTITION BY listing_id
                                 ORDER BY DateCrawled, price ASC NULLS FIRST) AS old_price FROM p)
SELECT listing_id, DateCrawled AS crawled_at, old_price, price AS new_price,
       price - old_price AS change
FROM l WHERE old_price IS NOT NULL AND price IS NOT NULL AND old_price <> price
"""


OUTPUT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in L.CATEGORY_COLUMNS]
    + [T.StructField("Price", T.DoubleType())]
    + [T.StructField(f"{c}_scaled", T.DoubleType()) for c in L.SCALED_COLUMNS])


def listings_export_single_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The centred listings published as one named CSV file, read back from that file.

    The file is written under the session's shared checkpoint folder.
    """
    target = scratch_path(spark, "listings-export") + "/car_data_cleaned.csv"
    publish_single_csv(listings_clean_centered(spark, folder), target)
    return read_published_csv(spark, target, OUTPUT_SCHEMA)


def run_listings_job(spark: SparkSession, input_csv, output_folder: str,
                     center: bool = False, mode: str = "errorifexists") -> dict:
    """CSV of raw listings -> cleaned CSV parts, quarantine table and saved scaler.

    Reads the CSV with a header and every column as text, drops the five unused
    columns, keeps the rows passing every rule, fills categories, scales and writes
    ``clean/`` (CSV with a header, one part per task), ``quarantine/`` (Parquet, with
    reasons) and ``scaler/``.  Returns the row counts of the run log, among them the
    survivors left out for a null Mileage or RegistrationMonth.
    """
    out = output_folder.rstrip("/")
    raw = read_listings_csv(spark, input_csv).drop(*[c for c in L.DROPPED_COLUMNS
                                                     if c != "DateCrawled"])
    counts = {r["name"]: r["rows"] for r in L.stage_counts(raw).collect()}
    clean = L.clean_listings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_listings_scaler(clean, center=center)
        save_scaler(spark, scaler, f"{out}/scaler")
        write_csv(scaled_listings(clean, scaler), f"{out}/clean", mode=mode)
        L.quarantine_listings(raw).write.mode(mode).parquet(f"{out}/quarantine")
    finally:
        clean.unpersist()
    counts["unscalable_dropped"] = counts["power_10_500"] - counts["scalable"]
    return counts


def run_listings_encoding(spark: SparkSession, input_csv, output_folder: str, mode: str = "errorifexists") -> None:
    """CSV of raw listings -> ``encoded/`` (all-numeric Parquet) with the ``codes/`` and ``scaler/`` it was made with.

    Later listings are encoded alike by ``encode_categories`` with the saved codes.
    """
    out = output_folder.rstrip("/")
    clean = L.clean_listings(read_listings_csv(spark, input_csv)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        L.category_codes(clean).write.mode(mode).parquet(f"{out}/codes")
        scaler = fit_listings_scaler(clean, center=False)
        save_scaler(spark, scaler, f"{out}/scaler")
        codes = spark.read.parquet(f"{out}/codes")
        L.encode_categories(scaled_listings(clean, scaler), codes).write.mode(mode).parquet(f"{out}/encoded")
    finally:
        clean.unpersist()


def run_listings_local(spark: SparkSession, input_csv, target_file: str) -> dict:
    """The local variant: profile, clean, z-score and publish exactly one named CSV file.

    Returns the profile of the cast columns before filtering and the row count after
    filtering; raises if the file is not produced.
    """
    raw = read_listings_csv(spark, input_csv)
    profile = [r.asDict() for r in P.describe(L.cast_listings(raw), L.NUMERIC_COLUMNS).collect()]
    clean = L.clean_listings(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaler = fit_listings_scaler(clean, center=True)
        publish_single_csv(scaled_listings(clean, scaler), target_file)
    finally:
        clean.unpersist()
    return {"profile": profile, "rows_after_filtering": scaler.rows, "file": target_file}


def listings_inferred_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Type of each raw listings column as its texts allow, and whether it is a feature to predict the price from."""
    types = infer_types(_raw(spark, folder)).withColumn("data_type", data_type())
    return types.select("position", "column_name", "data_type", "missing",
                        (F.col("data_type").isin(*NUMERIC) & (F.col("column_name") != "Price")).alias("is_feature"))
