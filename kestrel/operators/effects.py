"""How each feature moves a forest's prediction, averaged over all rows.

Setting a feature to a value for every row and scoring again would score the table once per value.  Instead each leaf
is a box, a range per feature.  A row that lies in the box on all other features reaches the leaf for just those values
that the box allows, so one pass over the rows answers all values of all features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.forest import Forest

# Pairs of rows and leaves compared at once; bounds the memory of a task.
PAIRS_AT_ONCE = 1 << 21


def leaf_boxes(forest: Forest, features: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower (exclusive) and upper bounds per leaf and feature, and the leaves' values.

    Places where the stored tree lacks a node, threshold or value count as leaves with the value NaN.
    """
    boxes = []
    for tree in forest.trees.values():
        waiting = [(0, np.full(len(features), -np.inf), np.full(len(features), np.inf))]
        while waiting:
            number, low, high = waiting.pop()
            node = tree.get(number)
            if node is None or node.feature is None or node.threshold is None:
                value = node.value if node is not None and node.feature is None else None
                boxes.append((low, high, np.nan if value is None else value))
                continue
            at = features.index(node.feature)
            below, above = high.copy(), low.copy()
            below[at], above[at] = min(high[at], node.threshold), max(low[at], node.threshold)
            waiting += [(i, a, b) for i, a, b in ((node.left, low, below), (node.right, above, high)) if a[at] < b[at]]
    low, high, value = zip(*boxes)
    return np.array(low), np.array(high), np.array(value, float)


def feature_effects(rows: DataFrame, forest: Forest) -> DataFrame:
    """Mean prediction over ``rows`` with one feature set to a value: ``feature``, ``set_to``, ``mean_prediction``.

    The values are the thresholds of the forest's nodes; null stands for any value above all of them.  Rows without a
    prediction are left out of a mean, and a mean of nothing is null.  ``rows`` has the features as columns without nulls.
    """
    nodes = [n for tree in forest.trees.values() for n in tree.values() if n.feature is not None and n.threshold is not None]
    values = {f: sorted({n.threshold for n in nodes if n.feature == f}) for f in forest.features}
    values = {f: [*found, np.inf] for f, found in values.items() if found}
    features, trees = forest.features, len(forest.trees)
    low, high, value = leaf_boxes(forest, features)
    known = ~np.isnan(value)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reached = {f: (low[:, [features.index(f)]] < v) & (v <= high[:, [features.index(f)]]) for f, v in values.items()}
        total, count = {f: np.zeros(len(v)) for f, v in values.items()}, {f: np.zeros(len(v), np.int64) for f, v in values.items()}
        step = max(1, PAIRS_AT_ONCE // len(value))
        for batch in batches:
            table = np.stack([batch[f].cast(pa.float64()).to_numpy(zero_copy_only=False) for f in features], axis=1)
            for start in range(0, len(table), step):
                part = table[start:start + step, :, None]
                inside = [(low[:, i] < part[:, i]) & (part[:, i] <= high[:, i]) for i in range(len(features))]
                misses = len(features) - np.sum(inside, axis=0, dtype=np.int32)
                for f in values:
                    others = (misses == ~inside[features.index(f)]).astype(float)
                    found = others[:, known] @ (reached[f][known] * value[known, None]) / trees
                    valid = others[:, ~known] @ reached[f][~known].astype(float) == 0
                    total[f] += np.where(valid, found, 0).sum(axis=0)
                    count[f] += valid.sum(axis=0)
        yield pa.record_batch([pa.array([f for f, v in values.items() for _ in v], pa.string()),
                               pa.array([i for v in values.values() for i in range(len(v))], pa.int32()),
                               pa.array(np.concatenate([*total.values(), []])),
                               pa.array(np.concatenate([*count.values(), []]).astype(np.int64))],
                              names=["feature", "place", "total", "rows"])

    found = (rows.select(*features).mapInArrow(sums, "feature string, place int, total double, rows long")
             .groupBy("feature", "place").agg(F.sum("total").alias("total"), F.sum("rows").alias("rows")))
    places = rows.sparkSession.createDataFrame(
        [(f, i, None if np.isinf(v) else float(v)) for f, all_values in values.items() for i, v in enumerate(all_values)],
        "feature string, place int, set_to double")
    return places.join(found, ["feature", "place"], "left").select(
        "feature", "set_to", F.try_divide("total", "rows").alias("mean_prediction"))
