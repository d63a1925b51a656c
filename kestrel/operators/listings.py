"""Used-car listings: typing, validity rules, category filling and quarantine.

Raw listings are text.  Numbers parse when the trimmed text is a plain decimal;
integer columns keep the integer part toward zero and become null outside the
32-bit range.  The cleaning rules run in a fixed order and the first failed rule
is the reason a row is quarantined; cleaned and quarantined rows together are
exactly the input rows.
"""

from __future__ import annotations

import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.parsing import parse_decimal, parse_int_toward_zero
from kestrel.operators.series import with_position

CATEGORY_COLUMNS = ["VehicleType", "Gearbox", "Model", "FuelType", "Brand", "NotRepaired"]
INT_COLUMNS = ["RegistrationYear", "Power", "Mileage", "RegistrationMonth"]
NUMERIC_COLUMNS = ["Price"] + INT_COLUMNS
SCALED_COLUMNS = INT_COLUMNS
DROPPED_COLUMNS = ["DateCrawled", "DateCreated", "LastSeen", "NumberOfPictures", "PostalCode"]
OUTPUT_COLUMNS = CATEGORY_COLUMNS + ["Price"] + [f"{c}_scaled" for c in SCALED_COLUMNS]
UNKNOWN = "unknown"

# Cleaning bounds of the listings job.
MIN_PRICE = 100
MIN_YEAR, MAX_YEAR = 1990, 2022
MIN_POWER, MAX_POWER = 10, 500

# Rule names in the order they are checked.
RULES = ["price", "year", "power", "unscalable"]


def parsed_numbers() -> dict[str, Column]:
    """Typed values of the five numeric text columns."""
    out = {"Price": parse_decimal("Price")}
    out.update({c: parse_int_toward_zero(c) for c in INT_COLUMNS})
    return out


def cast_listings(raw: DataFrame) -> DataFrame:
    """Replace the five numeric text columns by their typed values, in place."""
    return raw.withColumns(parsed_numbers())


def rule_checks(price: Column, year: Column, power: Column, mileage: Column,
                month: Column) -> list[tuple[str, Column]]:
    """(rule, passes) pairs; a null value fails its rule."""
    def ok(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))
    return [
        ("price", ok(price > F.lit(MIN_PRICE))),
        ("year", ok(year.between(MIN_YEAR, MAX_YEAR))),
        ("power", ok((power > F.lit(MIN_POWER)) & (power < F.lit(MAX_POWER)))),
        ("unscalable", mileage.isNotNull() & month.isNotNull()),
    ]


def typed_rule_checks() -> list[tuple[str, Column]]:
    return rule_checks(*[F.col(c) for c in NUMERIC_COLUMNS])


def first_failed_rule(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first rule that fails, null when all pass."""
    expr = F.lit(None).cast("string")
    for name, passes in reversed(checks):
        expr = F.when(~passes, F.lit(name)).otherwise(expr)
    return expr


def passes_all(checks: list[tuple[str, Column]]) -> Column:
    cond = F.lit(True)
    for _, passes in checks:
        cond = cond & passes
    return cond


def _merged_spelling(text: str) -> str:
    return unicodedata.normalize("NFC", text.lower()).strip() or UNKNOWN


def harmonise_categories(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Put category texts into lower case and composed Unicode form, without white space at the ends; empty ones are 'unknown'.

    Spark has no function for the composed form, so each distinct text of an Arrow batch is converted once in Python.
    """
    def merge(texts: pa.Array) -> pa.Array:
        coded = texts.fill_null("").dictionary_encode()
        return pa.array([_merged_spelling(t) for t in coded.dictionary.to_pylist()], pa.string()).take(coded.indices)

    convert = F.arrow_udf(merge, "string")
    return df.withColumns({c: convert(c) for c in columns})


def fill_categories(df: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Null becomes 'unknown'; any other text, the empty string included, is kept as is."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in columns})


def clean_listings(raw: DataFrame) -> DataFrame:
    """Typed, valid, filled listings (unscaled), one row per surviving input row."""
    typed = cast_listings(raw)
    return fill_categories(typed.where(passes_all(typed_rule_checks())))


def category_codes(clean: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Number the distinct texts of each column from 0: frequent ones first, equally frequent ones by code point.

    Returns ``category`` (the column's name), ``text`` and ``code``.  Texts are numbered in groups of
    one frequency and beginning, so a column with very many texts is not sorted in one task.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    counts = (clean.select(F.expr(f"stack({len(columns)}, {pairs}) AS (category, text)"))
              .groupBy("category", "text").agg(F.count(F.lit(1)).alias("n")))
    group = F.struct((-F.col("n")).alias("rank"), F.substring("text", 1, 3).alias("beginning"))
    numbered = with_position(counts, ["category"], [F.col("n").desc(), F.col("text")], group,
                             position_col="code", size_col=None)
    return numbered.select("category", "text", F.col("code").cast("int"))


def encode_categories(df: DataFrame, codes: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace each category column X by ``X_code``; a text that ``codes`` does not hold gets null."""
    others = [c for c in df.columns if c not in columns]
    for c in columns:
        own = codes.where(F.col("category") == c).select(F.col("text").alias(c), F.col("code").alias(f"{c}_code"))
        df = df.join(own, c, "left")
    return df.select(*[f"{c}_code" for c in columns], *others)


#: Training rows are dealt into so many folds; other rows have the fold NO_FOLD.
LEVEL_FOLDS = 5
NO_FOLD = -1
#: A text's level counts the mean of all rows like so many rows of its own.
LEVEL_WEIGHT = 20


def category_levels(train: DataFrame, label: str, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Mean ``label`` of the training rows with each text, for every ``fold`` from the rows of the other folds.

    So no row's own label, nor that of its fold, enters its level.  The level for ``NO_FOLD`` is that of all rows.
    Returns ``category``, ``text``, ``fold`` and ``level``; the text null has the mean of all rows.
    """
    pairs = ", ".join(f"'{c}', {c}" for c in columns)
    parts = (train.select("fold", F.col(label).alias("label"), F.expr(f"stack({len(columns)}, {pairs}) AS (category, text)"))
             .groupBy("category", "text", "fold").agg(F.sum("label").alias("total"), F.count("label").alias("n")))
    folds = F.explode(F.sequence(F.lit(NO_FOLD), F.lit(LEVEL_FOLDS - 1)))
    counted = parts.withColumnRenamed("fold", "own").withColumn("fold", folds).where("fold != own")
    common = counted.groupBy("category", "fold").agg((F.sum("total") / F.sum("n")).alias("common"))
    texts = counted.groupBy("category", "text", "fold").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    level = (F.col("total") + LEVEL_WEIGHT * F.col("common")) / (F.col("n") + LEVEL_WEIGHT)
    return (texts.join(common, ["category", "fold"]).select("category", "text", "fold", level.alias("level"))
            .unionByName(common.select("category", F.lit(None).cast("string").alias("text"), "fold", F.col("common").alias("level"))))


def with_category_levels(df: DataFrame, levels: DataFrame, columns: list[str] = CATEGORY_COLUMNS) -> DataFrame:
    """Replace each category column X by ``X_level``; a text without a level in the row's fold gets the mean of all rows."""
    others = [c for c in df.columns if c not in columns]
    common = levels.where("text is null").groupBy("fold").agg(F.first("level").alias("common_level"))
    df = df.join(F.broadcast(common), "fold", "left")
    for c in columns:
        own = levels.where((F.col("category") == c) & F.col("text").isNotNull()).select(
            F.col("text").alias(c), "fold", F.col("level").alias(f"{c}_level"))
        df = df.join(own, [c, "fold"], "left")
    return df.select(*[F.coalesce(f"{c}_level", "common_level", F.lit(0.0)).alias(f"{c}_level") for c in columns], *others)


def quarantine_listings(raw: DataFrame) -> DataFrame:
    """Rows failing a rule, with the first failed rule as ``reason`` and the raw texts."""
    p = parsed_numbers()
    checks = rule_checks(p["Price"], p["RegistrationYear"], p["Power"], p["Mileage"],
                         p["RegistrationMonth"])
    reason = first_failed_rule(checks)
    return (raw.withColumn("reason", reason).where(F.col("reason").isNotNull())
            .select("listing_id", "reason", *NUMERIC_COLUMNS))


def stage_counts(raw: DataFrame) -> DataFrame:
    """Rows left after reading and after each rule, counted in one pass."""
    p = parsed_numbers()
    checks = rule_checks(p["Price"], p["RegistrationYear"], p["Power"], p["Mileage"],
                         p["RegistrationMonth"])
    names = ["read", "price_above_100", "year_1990_2022", "power_10_500", "scalable"]
    aggs, cond = [F.count(F.lit(1)).alias("s1")], F.lit(True)
    for i, (_, passes) in enumerate(checks, start=2):
        cond = cond & passes
        aggs.append(F.count_if(cond).cast("long").alias(f"s{i}"))
    row = raw.agg(*aggs)
    stack = ", ".join(f"{i}, '{n}', s{i}" for i, n in enumerate(names, start=1))
    return row.select(F.expr(f"stack({len(names)}, {stack}) AS (step, name, rows)")) \
        .select(F.col("step").cast("int"), "name", F.col("rows").cast("long"))


def latest_crawl(raw: DataFrame) -> DataFrame:
    """Latest crawl of every advert and the number of distinct crawled rows it has.

    Latest means the greatest ``DateCrawled`` text, then the greatest Price, LastSeen,
    Model and Brand texts, nulls lowest: a ``max`` over a struct, which merges
    partially like any aggregate, so a much re-crawled advert is never gathered.
    """
    whole_row = F.struct(*[F.col(c) for c in raw.columns])
    order = ["DateCrawled", "Price", "LastSeen", "Model", "Brand"]
    g = raw.groupBy("listing_id").agg(
        F.max(F.struct(*[F.col(c) for c in order])).alias("_latest"),
        F.count_distinct(whole_row).alias("crawls"))
    return g.select("listing_id", *[F.col(f"_latest.{c}").alias(c) for c in
                                    ["DateCrawled", "Price", "Brand", "Model", "LastSeen"]],
                    "crawls")
