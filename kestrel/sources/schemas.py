"""Column types inferred from text, kept as small tables that can be merged.

Each text maps to the set of types that it fits, as bits, and a column's set is the intersection over its
texts.  So one aggregate infers all columns in one pass, and the findings of new
files merge with stored ones without reading old files again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.parsing import parse_timestamp
from kestrel.sources.csv import header_names, read_options, text_schema

#: Inferable types, narrowest first; the place in this order is the type's bit.
TYPES = {"int": T.IntegerType(), "bigint": T.LongType(), "double": T.DoubleType(), "timestamp": T.TimestampNTZType(),
         "boolean": T.BooleanType()}
NUMERIC = ("int", "bigint", "double")
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
NUMBER_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def _column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def _bits(*names: str) -> Column:
    return F.lit(sum(1 << list(TYPES).index(name) for name in names))


def fitting_types(text: Column) -> Column:
    """The types that a trimmed text fits, as bits."""
    integer = (F.when(text.try_cast("int").isNotNull(), _bits(*NUMERIC))
               .when(text.try_cast("bigint").isNotNull(), _bits("bigint", "double")).otherwise(_bits("double")))
    return (F.when(text.rlike(INTEGER_TEXT), integer).when(text.rlike(NUMBER_TEXT), _bits("double"))
            .when(parse_timestamp(text).isNotNull(), _bits("timestamp"))
            .when(F.lower(text).isin("true", "false"), _bits("boolean")).otherwise(F.lit(0)))


def infer_types(raw: DataFrame) -> DataFrame:
    """One row per column of an all-text table: ``position`` (from 0), ``column_name``, ``fits`` and ``missing``.

    ``fits`` is null for a column without a text other than spaces; ``missing`` counts its nulls and blank texts.
    """
    texts = {name: F.nullif(F.trim(_column(name).cast("string")), F.lit("")) for name in raw.columns}
    found = raw.agg(*[part for i, text in enumerate(texts.values()) for part in (
        F.bit_and(F.when(text.isNotNull(), fitting_types(text))).alias(f"fits_{i}"), F.count_if(text.isNull()).alias(f"missing_{i}"))])
    return found.select(F.inline(F.array(*[F.struct(
        F.lit(i).alias("position"), F.lit(name).alias("column_name"), F.col(f"fits_{i}").alias("fits"), F.col(f"missing_{i}").alias("missing"))
        for i, name in enumerate(texts)])))


def merge_types(*found: DataFrame) -> DataFrame:
    """Findings over several loads as if they had been one; columns are matched by name."""
    together = found[0]
    for other in found[1:]:
        together = together.unionByName(other)
    return together.groupBy("column_name").agg(F.min("position").alias("position"), F.bit_and("fits").alias("fits"),
                                               F.sum("missing").alias("missing")).select(*found[0].columns)


def data_type() -> Column:
    """The name of the narrowest type in ``fits``; 'string' if no other holds all texts, or there are none."""
    chosen = F.lit("string")
    for name in reversed(TYPES):
        chosen = F.when(F.col("fits").bitwiseAND(_bits(name)) != 0, name).otherwise(chosen)
    return chosen


def read_text_csv(spark: SparkSession, paths) -> DataFrame:
    """Any CSV files with one header, all columns as text."""
    return spark.read.options(**read_options()).schema(text_schema(header_names(spark, paths))).csv(paths)


def save_types(found: DataFrame, path: str) -> str:
    """Save findings into a folder of their own, replacing older ones."""
    found.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_types(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def as_schema(found: DataFrame) -> T.StructType:
    """The findings as a schema, in the order of the columns."""
    rows = found.select("position", "column_name", data_type().alias("data_type")).orderBy("position", "column_name").collect()
    return T.StructType([T.StructField(row.column_name, TYPES.get(row.data_type, T.StringType())) for row in rows])


def numeric_columns(schema: T.StructType, besides: Sequence[str] = ()) -> list[str]:
    """Names of the numeric columns but those in ``besides``, in schema order: the features a table offers."""
    return [field.name for field in schema if isinstance(field.dataType, T.NumericType) and field.name not in besides]
