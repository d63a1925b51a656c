"""Standard scaling fitted with one distributed aggregate.

A :class:`ScalerModel` holds, per feature and in order, the mean and sample
standard deviation (divisor n - 1) of the fitting rows.  Transforming is a plain
projection with the statistics as literals, so it stays inside whole-stage code
generation.  A zero or undefined deviation scales to 0.0, in both modes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass
class ScalerModel:
    features: list[str]
    means: list[float | None]
    sds: list[float | None]
    center: bool = True
    suffix: str = "_scaled"
    rows: int = 0
    extra: dict = field(default_factory=dict)

    def scaled(self, name: str, source: Column | None = None) -> Column:
        i = self.features.index(name)
        x = (source if source is not None else F.col(name)).cast("double")
        mean, sd = self.means[i], self.sds[i]
        if sd is None or sd == 0.0 or sd != sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        num = x - F.lit(mean) if self.center else x
        return num / F.lit(sd)

    def transform(self, df: DataFrame, keep: list[str] | None = None,
                  after: list[str] | None = None) -> DataFrame:
        """Project ``keep`` columns, then every ``<feature><suffix>``, then ``after`` columns."""
        scaled = [self.scaled(f).alias(f + self.suffix) for f in self.features]
        return df.select(*(keep or []), *scaled, *(after or []))

    def params(self, spark: SparkSession) -> DataFrame:
        """The statistics as a table: position (from 1), feature, mean, sd."""
        rows = [(i + 1, f, self.means[i], self.sds[i]) for i, f in enumerate(self.features)]
        return spark.createDataFrame(rows, PARAMS_SCHEMA)


PARAMS_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("mean", T.DoubleType()),
    T.StructField("sd", T.DoubleType()),
])


def fit_stats(df: DataFrame, features: list[str]) -> DataFrame:
    """One-row aggregate of count, mean and sample deviation of every feature."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"{f}__mean"), F.stddev_samp(x).alias(f"{f}__sd")]
    return df.agg(*aggs)


def fit_scaler(df: DataFrame, features: list[str], center: bool = True) -> ScalerModel:
    """Fit mean and sample deviation of ``features`` over ``df`` in one pass.

    Runs one aggregate job (partial aggregates per partition, one row returned);
    over an empty input the statistics are null.
    """
    row = fit_stats(df, features).first()
    return ScalerModel(features=list(features),
                       means=[row[f"{f}__mean"] for f in features],
                       sds=[row[f"{f}__sd"] for f in features],
                       center=center, rows=row["_rows"])


def part_statistics(df: DataFrame, parts: list[str], features: list[str]) -> DataFrame:
    """Count, mean and sum of squared deviations of every feature in each part, for example each day.

    One row per part and feature, with the feature's ``position``.  Stored ones answer for their rows in ``merged_scaler``, so
    a new day needs only its own rows and a corrected day replaces its own statistics.
    """
    x = {f: F.col(f).cast("double") for f in features}
    found = df.groupBy(*parts).agg(*[F.struct(
        F.lit(i).alias("position"), F.lit(f).alias("feature"), F.count(x[f]).alias("rows"), F.avg(x[f]).alias("mean"),
        (F.var_pop(x[f]) * F.count(x[f])).alias("squares")).alias(f"_{i}") for i, f in enumerate(features)])
    return found.select(*parts, F.inline(F.array(*[f"_{i}" for i in range(len(features))])))


def merged_scaler(statistics: DataFrame, center: bool = True) -> ScalerModel:
    """The scaler of all rows behind ``part_statistics``, as ``fit_scaler`` over them would give.

    Deviations within the parts add up, and so do those of the parts' means from the common mean; nothing cancels out.
    """
    means = statistics.groupBy("position", "feature").agg(
        F.sum("rows").alias("n"), (F.sum(F.col("rows") * F.col("mean")) / F.nullif(F.sum("rows"), F.lit(0))).alias("common"))
    away = F.col("mean") - F.col("common")
    rows = statistics.join(means, ["position", "feature"]).groupBy("position", "feature", "n", "common").agg(
        F.sum(F.col("squares") + F.col("rows") * away * away).alias("squares")).orderBy("position").collect()
    sds = [(r.squares / (r.n - 1)) ** 0.5 if r.n > 1 else None for r in rows]
    return ScalerModel(features=[r.feature for r in rows], means=[r.common for r in rows], sds=sds, center=center,
                       rows=max((r.n for r in rows), default=0))
