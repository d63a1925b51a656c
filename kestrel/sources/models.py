"""Persistence of fitted scalers and forests as small tables with feature names and order.

A scaler is saved into its own folder (replaced on every save, nothing else is
touched) as one Parquet table: position, feature, mean, sd and the centring flag.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.scaling import ScalerModel


def save_scaler(spark: SparkSession, model: ScalerModel, path: str) -> str:
    table = model.params(spark).withColumn("center", F.lit(model.center))
    table.coalesce(1).write.mode("overwrite").parquet(path)
    return path


def load_scaler(spark: SparkSession, path: str) -> ScalerModel:
    rows = sorted(spark.read.parquet(path).collect(), key=lambda r: r["position"])
    if not rows:
        raise ValueError(f"no scaler saved at {path}")
    return ScalerModel(features=[r["feature"] for r in rows],
                       means=[r["mean"] for r in rows],
                       sds=[r["sd"] for r in rows],
                       center=bool(rows[0]["center"]))


def forest_node_rows(spark: SparkSession, pipeline_folder: str, forest_uid: str, scaler: ScalerModel) -> DataFrame:
    """The trees of a saved pipeline's forest as rows of the stored forest, for unscaled features.

    The forest's inputs are the features of ``scaler`` in its order.  A scaled value is at most a threshold
    exactly when the unscaled one is at most the threshold scaled back, so the rows predict what the pipeline does.
    """
    saved = spark.read.parquet(f"{pipeline_folder}/stages/*_{forest_uid}/data")
    node = saved.select("treeID", "nodeData.*")
    inner = F.col("leftChild") >= 0
    value_of = lambda values: F.get(F.array(*[F.lit(v).cast("double") for v in values]), F.col("split.featureIndex"))
    mean = value_of(scaler.means) if scaler.center else F.lit(0.0)
    key = F.col("treeID").cast("long") * F.lit(1 << 31) + F.col("id")
    return node.select(
        key.alias("node_key"), F.col("treeID").alias("tree_id"), F.col("id").alias("node_id"),
        F.when(inner, F.get(F.array(*map(F.lit, scaler.features)), F.col("split.featureIndex"))).alias("feature"),
        F.when(inner, F.col("split.leftCategoriesOrThreshold")[0] * value_of(scaler.sds) + mean).alias("threshold"),
        F.when(inner, F.col("leftChild")).alias("left_child"), F.when(inner, F.col("rightChild")).alias("right_child"),
        F.when(~inner, F.col("prediction")).alias("value"))
