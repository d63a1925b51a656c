"""Connected components of an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest partner of a; counts combine before the shuffle."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a")


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node hangs on one centre and no centre hangs on another."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .unionAll(edges.select("b", F.lit(0), F.lit(1))))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
            .filter("up > 1 or (up = 1 and down = 1)").isEmpty())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (long columns a, b) with the smallest node it reaches.

    Alternates two star operations: larger neighbours move to a node's smallest neighbour,
    then smaller ones do.  Both keep connectivity, so the edges end as one star per
    component.  Returns (node, component) for each node that is not its component's smallest.
    """
    edges = stored(edges.filter("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _is_star_forest(edges):
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_least(both).filter("b > a").select(
            F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
        small = _to_least(large)
        edges = stored(small.select("a", F.col("least").alias("b"))
                       .unionAll(small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
