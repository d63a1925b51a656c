"""Regression forest stored one row per node, scored in Arrow batches.

The stored forest is read once per job, laid out as flat arrays and sent to the
workers with the scoring function.  A batch of rows walks each tree together, one
level per step, so a forest of any number of trees takes the same path.

Traversal rule: start at node 0; at an inner node go to ``left_child`` when the
row's value of ``feature`` is at most ``threshold``, else (a null value too) to
``right_child``; the tree's answer is the ``value`` of the leaf reached.  A row that
meets a node with missing parts gets no answer from that tree, so its prediction is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Feature rows that walk the trees together; bounds the memory of long requests.
ROWS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Node:
    feature: str | None
    threshold: float | None
    left: int | None
    right: int | None
    value: float | None


@dataclass
class Forest:
    trees: dict[int, dict[int, Node]]

    @property
    def features(self) -> list[str]:
        names = {n.feature for t in self.trees.values() for n in t.values() if n.feature}
        return sorted(names)

    def node_count(self) -> int:
        return sum(len(t) for t in self.trees.values())

    def depth(self) -> int:
        def walk(tree, i, d):
            n = tree.get(i)
            if n is None or n.feature is None:
                return d
            return max(walk(tree, n.left, d + 1), walk(tree, n.right, d + 1))
        return max(walk(t, 0, 0) for t in self.trees.values())

    def predict_one(self, row: Mapping[str, float]) -> float | None:
        """Plain-Python prediction of one row, used to check the batch scoring."""
        total = 0.0
        for tree in self.trees.values():
            n = tree.get(0)
            while n is not None and n.feature is not None:
                if n.threshold is None:
                    return None
                n = tree.get(n.left if row[n.feature] <= n.threshold else n.right)
            if n is None or n.value is None:
                return None
            total += n.value
        return total / len(self.trees)


def load_forest(nodes: DataFrame) -> Forest:
    """Read the node table once; a model is as large as it was trained, not as the data."""
    trees: dict[int, dict[int, Node]] = {}
    cols = ["tree_id", "node_id", "feature", "threshold", "left_child", "right_child", "value"]
    # trees are added up in one order, so that rounding does not depend on how the table is stored
    for r in nodes.select(*cols).orderBy("tree_id").collect():
        trees.setdefault(r["tree_id"], {})[r["node_id"]] = Node(
            r["feature"], r["threshold"], r["left_child"], r["right_child"], r["value"])
    if not trees:
        raise ValueError("the forest has no trees")
    return Forest(trees)


class FlatForest:
    """All nodes in arrays: a leaf is its own child, so rows that arrived stay there.

    The last place stands for missing nodes and has no value, which NaN marks.
    """

    def __init__(self, forest: Forest, features: Sequence[str]):
        nodes = [(t, i, n) for t, tree in forest.trees.items() for i, n in tree.items()]
        place = {(t, i): at for at, (t, i, _) in enumerate(nodes)}
        missing = len(nodes)

        def child(at: int, tree: int, node: Node, number: int | None) -> int:
            if node.feature is None:
                return at
            return missing if node.threshold is None else place.get((tree, number), missing)

        self.roots = [place.get((t, 0), missing) for t in forest.trees]
        self.depth = forest.depth()
        self.feature = np.array([features.index(n.feature) if n.feature else 0 for *_, n in nodes] + [0])
        self.threshold = np.array([n.threshold if n.feature else 0.0 for *_, n in nodes] + [0.0], float)
        self.value = np.array([0.0 if n.feature else n.value for *_, n in nodes] + [None], float)
        self.left = np.array([child(at, t, n, n.left) for at, (t, _, n) in enumerate(nodes)] + [missing])
        self.right = np.array([child(at, t, n, n.right) for at, (t, _, n) in enumerate(nodes)] + [missing])

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Mean leaf value of each column of ``values``, which has one line per feature; NaN where a tree has none."""
        parts = [self._walk(values[:, low:low + ROWS_AT_ONCE])
                 for low in range(0, values.shape[1], ROWS_AT_ONCE)]
        return np.concatenate(parts) if parts else np.zeros(0)

    def _walk(self, values: np.ndarray) -> np.ndarray:
        rows, total = np.arange(values.shape[1]), np.zeros(values.shape[1])
        for root in self.roots:
            at = np.full(values.shape[1], root)
            for _ in range(self.depth):
                low = values[self.feature[at], rows] <= self.threshold[at]
                at = np.where(low, self.left[at], self.right[at])
            total += self.value[at]
        return total / len(self.roots)


def _feature_values(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.stack([c.cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns])


def forest_prediction(forest: Forest) -> Column:
    """Mean leaf value over all trees for the row's columns named as the features."""
    flat = FlatForest(forest, forest.features)

    def predict(*columns: pa.Array) -> pa.Array:
        return pa.array(flat.predict(_feature_values(columns)), from_pandas=True)

    return F.arrow_udf(predict, "double")(*forest.features)


def forest_predictions(forest: Forest, rows: Column) -> Column:
    """An array of predictions for an array of feature structs, in its order; null for null."""
    flat = FlatForest(forest, forest.features)

    def predict(batch: pa.Array) -> pa.Array:
        sizes = batch.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        structs = batch.flatten()
        found = flat.predict(_feature_values([structs.field(name) for name in forest.features]))
        ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(found, from_pandas=True), mask=batch.is_null())

    return F.arrow_udf(predict, "array<double>")(rows)
