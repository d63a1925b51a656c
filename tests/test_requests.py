import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import Row

from kestrel.functions.forest import (Forest, Node, forest_prediction, forest_predictions,
                                      load_forest)
from kestrel.operators import requests as Q
from kestrel.sources.tables import forest_nodes, scoring_requests
from tests.request_decoder import FEATURES, classify


def _expected(spark, folder):
    forest = load_forest(forest_nodes(spark, folder))
    out = {}
    for r in scoring_requests(spark, folder).collect():
        reason, kind, rows = classify(r.content_type, r.accept, r.body)
        preds = None
        if rows is not None:
            preds = [forest.predict_one(dict(zip(FEATURES, row))) for row in rows]
        out[(r.request_id, r.received_at)] = (reason, kind, preds)
    return out


@pytest.fixture(scope="module")
def expected(spark, sf001):
    return _expected(spark, sf001)


def test_shapes_and_edge_bodies(spark):
    records = '[{"lag_1":10,"rolling_mean":60},{"lag_1":50,"rolling_mean":20}]'
    full = {f: 1 for f in FEATURES}
    two = [dict(full, lag_1=10, rolling_mean=60.5), dict(full, lag_1=50)]
    bodies = [
        ("application/json", json.dumps(two)),
        ("application/json", json.dumps({f: [r[f] for r in two] for f in FEATURES})),
        ("application/json", json.dumps({f: {"0": two[0][f], "1": two[1][f]} for f in FEATURES})),
        ("application/json", json.dumps([[r[f] for f in FEATURES] for r in two])),
        ("text/csv", ",".join(reversed(FEATURES)) + "\n"
         + "\n".join(",".join(str(r[f]) for f in reversed(FEATURES)) for r in two)),
        ("application/json", records),                                   # missing features
        ("application/json", json.dumps(two)[:-5]),                      # cut short
        ("application/json", json.dumps({f: [1, 2] if f != "day" else [1] for f in FEATURES})),
        ("application/json", json.dumps([dict(full, day="3")])),         # text value
        ("application/json", "[]"),
        ("text/csv", ",".join(FEATURES)),                                # header only
        ("text/csv", ",".join(FEATURES) + "\n1,2,3"),                    # short line
        ("text/csv", ",".join(FEATURES) + "\n" + ",".join(["x"] * 9)),   # non-numeric
        ("text/plain", "1,2"),
        ("application/json", None),
    ]
    df = spark.createDataFrame(
        [Row(request_id=i, content_type=ct, accept="application/json", body=b)
         for i, (ct, b) in enumerate(bodies)],
        "request_id long, content_type string, accept string, body string")
    got = {r.request_id: r for r in Q.decode_requests(df).collect()}
    for i, (ct, b) in enumerate(bodies):
        reason, _, rows = classify(ct, "application/json", b)
        assert got[i].reason == reason, (i, got[i].reason, reason)
        if rows is not None:
            assert [[getattr(x, f) for f in FEATURES] for x in got[i].rows] == rows
    first = [[getattr(x, f) for f in FEATURES] for x in got[0].rows]
    for i in range(1, 5):
        assert [[getattr(x, f) for f in FEATURES] for x in got[i].rows] == first


def test_batch_scoring_equals_tree_walk(spark, sf001):
    forest = load_forest(forest_nodes(spark, sf001))
    rows = [{f: float((i * 7 + j * 13) % 150) for j, f in enumerate(FEATURES)} for i in range(40)]
    df = spark.createDataFrame([tuple(r[f] for f in FEATURES) for r in rows],
                               ", ".join(f"{f} double" for f in FEATURES))
    expected = pytest.approx([forest.predict_one(r) for r in rows], rel=1e-12)
    assert [r[0] for r in df.select(forest_prediction(forest)).collect()] == expected
    whole = df.coalesce(1).agg(F.collect_list(F.struct(*FEATURES)).alias("rows"))
    whole = whole.unionByName(spark.createDataFrame(
        [(None,), ([],)], f"rows array<{Q.ROW_TYPE}>")).coalesce(1)
    found = [r[0] for r in whole.select(forest_predictions(forest, F.col("rows"))).collect()]
    assert found[0] == expected and found[1:] == [None, []]


def test_missing_parts_give_no_prediction(spark):
    inner, leaf = Node("lag_1", 5.0, 1, 2, None), Node(None, None, None, None, 3.0)
    whole = {0: inner, 1: leaf, 2: leaf}
    broken = [{0: inner, 1: leaf}, {0: inner, 1: leaf, 2: Node(None, None, None, None, None)}, {1: leaf},
              {0: Node("lag_1", None, 1, 2, None), 1: leaf, 2: leaf}]
    df = spark.createDataFrame([(1.0,), (9.0,)], "lag_1 double").coalesce(1)
    for tree, expected in zip(broken, [[3.0, None], [3.0, None], [None, None], [None, None]]):
        forest = Forest({1: whole, 2: tree})
        assert [r[0] for r in df.select(forest_prediction(forest)).collect()] == expected
        assert [forest.predict_one({"lag_1": x}) for x in (1.0, 9.0)] == expected


def test_forest_of_any_size(spark):
    # 60 made-up trees of 4,095 nodes each; leaf values tell the path taken
    trees = {}
    for t in range(60):
        inner = {i: Node(FEATURES[(i + t) % 9], float((i * 31 + t) % 150), 2 * i + 1, 2 * i + 2, None)
                 for i in range(2047)}
        trees[t] = inner | {i: Node(None, None, None, None, float(i + t)) for i in range(2047, 4095)}
    forest = Forest(trees)
    row = {f: 10.0 * j for j, f in enumerate(FEATURES)}
    df = spark.createDataFrame([tuple(row.values())], ", ".join(f"{f} double" for f in FEATURES))
    assert df.select(forest_prediction(forest)).first()[0] == pytest.approx(forest.predict_one(row))
