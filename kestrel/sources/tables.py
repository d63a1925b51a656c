"""Raw input tables and their declared schemas.

The four project tables carry text exactly as a CSV reader hands it over; all
cleaning happens in the operators.  Readers select only the columns a job needs
so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column order of the raw listings file (all text except the advert id).
LISTING_TEXT_COLUMNS = [
    "DateCrawled", "Price", "VehicleType", "RegistrationYear", "Gearbox", "Power", "Model",
    "Mileage", "RegistrationMonth", "FuelType", "Brand", "NotRepaired", "DateCreated",
    "NumberOfPictures", "PostalCode", "LastSeen",
]

CAR_LISTINGS_SCHEMA = T.StructType(
    [T.StructField("listing_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in LISTING_TEXT_COLUMNS]
)

TAXI_DEMAND_SCHEMA = T.StructType([
    T.StructField("zone_id", T.LongType()),
    T.StructField("datetime", T.StringType()),
    T.StructField("num_orders", T.IntegerType()),
    T.StructField("received_at", T.TimestampNTZType()),
])

SCORING_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("accept", T.StringType()),
    T.StructField("body", T.StringType()),
])

FOREST_NODES_SCHEMA = T.StructType([
    T.StructField("node_key", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
])

SCHEMAS = {
    "car_listings": CAR_LISTINGS_SCHEMA,
    "taxi_demand": TAXI_DEMAND_SCHEMA,
    "scoring_requests": SCORING_REQUESTS_SCHEMA,
    "forest_nodes": FOREST_NODES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``; known tables are read with their declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def car_listings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "car_listings")


def taxi_demand(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_demand")


def scoring_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scoring_requests")


def forest_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "forest_nodes")
