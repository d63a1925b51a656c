import numpy as np
import pytest

from kestrel.llm.eigen import leading_pairs, minres
from kestrel.llm.whitening import fit_whitening, on_grid, whitened_vectors


def test_minres_solves_indefinite_systems():
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(30, 30)))[0]
    matrix = turn * np.linspace(-3, 5, 30) @ turn.T
    right = draw.normal(size=(30, 4))
    assert np.allclose(matrix @ minres(lambda x: matrix @ x, right, 1e-12, 60), right, atol=1e-8)


@pytest.mark.parametrize("size, values", [
    (200, np.linspace(1, 2, 200)),
    (120, np.r_[[5, 5, 5, 4.999999, 4], np.linspace(0, 1, 115)]),
    (40, np.r_[[3, 2, 1], np.zeros(37)]),
    (5, np.array([5.0, 4, 3, 2, 1])),
    (1, np.array([2.0])),
])
def test_leading_pairs_equal_a_full_decomposition(size, values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(size, size)))[0]
    matrix = turn * values @ turn.T
    found, vectors = leading_pairs(lambda x: matrix @ x, size, 8)
    count = min(8, size)
    assert np.allclose(found, np.sort(values)[::-1][:count], atol=1e-12 * values.max())
    assert np.allclose(vectors.T @ vectors, np.eye(count), atol=1e-12)
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-12 * values.max()


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)


def test_whitened_rows_equal_numpy(spark):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(400, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    vectors[100:250] = vectors[100]
    bad = [(None, None), (900, [None] * 12), (901, [float("nan")] * 12), (902, [1.0] * 11 + [float("inf")]), (903, [])]
    rows = [(i // 2, v.tolist()) for i, v in enumerate(vectors)] + bad
    found = whitened_vectors(table(spark, rows).selectExpr("*", "'x' as n", "'y' as component"), shift=100000).collect()
    x = np.floor(1024 * vectors.astype(float)).astype(np.int64) + 100000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(x))
    values, components = values[::-1], components[:, ::-1]
    assert len(found) == 8 * len(x)
    for k in range(8):
        mine = sorted((r for r in found if r.component == k + 1), key=lambda r: (r.vec_id, r.whitened))
        white = centred @ components[:, k] / np.sqrt(values[k])
        same = [sorted(zip(np.arange(len(x)) // 2, sign * white)) for sign in (1, -1)]
        assert min(np.abs(np.array([r.whitened for r in mine]) - [w for _, w in other]).max() for other in same) < 1e-9
        assert all(abs(r.explained - values[k] / values.sum()) < 1e-12 and r.identity_error < 1e-10 and r.n == 400 for r in mine)
    exact = sorted((i // 2, int(((len(x) * v - x.sum(axis=0)).astype(object) ** 2).sum())) for i, v in enumerate(x))
    assert sorted((r.vec_id, int(r.deviation)) for r in found if r.component == 1) == exact


def test_few_or_constant_vectors(spark):
    assert whitened_vectors(table(spark, [])).count() == 0
    assert whitened_vectors(table(spark, [(1, None)])).count() == 0
    assert whitened_vectors(table(spark, [(1, [1.0, 2.0])] * 5)).count() == 0
    line = whitened_vectors(table(spark, [(i, [float(i), 2.0 * i, 1.0]) for i in range(4)])).collect()
    assert sorted(r.vec_id for r in line) == [0, 1, 2, 3] and {r.component for r in line} == {1}
    with pytest.raises(ValueError):
        fit_whitening(on_grid(table(spark, [(1, [1.0]), (2, [1.0, 2.0])])))
