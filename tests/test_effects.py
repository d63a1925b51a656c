"""Feature effects against scoring every row again for every value."""

import math

import pytest

from kestrel.functions.forest import Forest, Node, load_forest
from kestrel.operators.effects import feature_effects
from kestrel.plans import demand_job as J
from kestrel.sources.tables import forest_nodes


def _expected(forest, rows):
    expected = {}
    for tree in forest.trees.values():
        for n in tree.values():
            if n.feature is not None:
                expected |= {(n.feature, v): None for v in (n.threshold, None)}
    for feature, value in expected:
        found = [forest.predict_one({**row, feature: math.inf if value is None else value}) for row in rows]
        found = [p for p in found if p is not None]
        expected[feature, value] = pytest.approx(sum(found) / len(found)) if found else None
    return expected


def _found(effects):
    rows = effects.collect()
    found = {(r.feature, r.set_to): r.mean_prediction for r in rows}
    assert len(found) == len(rows)
    return found


def test_stored_forest(spark, sf001):
    forest = load_forest(forest_nodes(spark, sf001))
    rows = J.demand_features(spark, sf001).where("day = 3 and hour(datetime) = 7")
    assert _found(feature_effects(rows, forest)) == _expected(forest, [r.asDict() for r in rows.collect()])


def test_incomplete_trees_and_no_rows(spark):
    whole = {0: Node("a", 1.0, 1, 2, None), 1: Node("b", 5.0, 3, 4, None), 2: Node(None, None, None, None, 7.0),
             3: Node(None, None, None, None, 1.0), 4: Node("a", 0.0, 5, 6, None), 5: Node(None, None, None, None, 2.0),
             6: Node(None, None, None, None, 3.0)}
    lacking = {0: Node("b", 4.0, 1, 2, None), 1: Node(None, None, None, None, 4.0), 2: Node("a", 2.0, 3, 9, None),
               3: Node(None, None, None, None, None)}
    forest = Forest({0: whole, 1: lacking})
    rows = spark.createDataFrame([(a, b) for a in (-1, 0, 1, 2, 3) for b in (3, 4, 5, 6)], "a int, b int")
    assert _found(feature_effects(rows, forest)) == _expected(forest, [r.asDict() for r in rows.collect()])
    assert set(_found(feature_effects(rows.limit(0), forest)).values()) == {None}
