import random

import numpy as np
import pytest

from kestrel.llm.quality_ranking import fit_preferences, fit_quality, measure_quality, score_quality


def corpus(count, seed):
    """Invented prose; every fifth text is made bad on purpose by symbols, capitals or repeated words."""
    draw = random.Random(seed)
    rows = []
    for doc_id in range(count):
        words = ["".join(draw.choice("aeioustrnlm") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(5, 120))]
        good = doc_id % 5 > 0
        if not good:
            spoil = draw.choice([lambda w: w + "%%%", lambda w: w.upper() + "!!", lambda w: " ".join([w] * 4)])
            words = [spoil(w) for w in words]
        rows.append((doc_id, " ".join(words) + ".", int(good)))
    return rows


def test_held_out_texts_are_told_apart(documents, spark):
    rows = corpus(800, 1)
    measured = measure_quality(documents([r[:2] for r in rows] + [(None, None), (0, ""), (1, "x" * 300000)]).selectExpr("*", "1 as features"))
    labels = [(r[0], r[2]) for r in rows if r[0] % 4]
    odd = [(None, 1), (4, None), (8, 7), (12, 0), (12, 1), (9999, 1)]
    model = fit_quality(measured, spark.createDataFrame(labels + odd + labels[:5], "doc_id long, quality int"))
    found = score_quality(measured, model).collect()
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found)
    scores = {r.doc_id: r.score for r in found if r.doc_id is not None and r.doc_id > 1}
    right = [(scores[i] >= 0.7) == bool(good) for i, _, good in rows if i % 4 == 0 and i > 1]
    assert np.mean(right) > 0.97


def test_weights_equal_plain_gradient_descent(spark):
    draw = np.random.default_rng(5)
    better, worse = draw.normal(0.3, 1, (300, 3)), draw.normal(0, 2, (300, 3))
    worse[:, 2] = better[:, 2]
    pairs = spark.createDataFrame(list(zip(better.tolist(), worse.tolist())), "better array<float>, worse array<float>").repartition(4)
    gap = better - worse
    scale = np.sqrt((gap ** 2).mean(axis=0))[:2]
    weights = np.zeros(2)
    for _ in range(20000):
        lost = 1 / (1 + np.exp(gap[:, :2] / scale @ weights))
        weights += 0.5 * ((lost[:, None] * gap[:, :2] / scale).mean(axis=0) - 0.01 * weights)
    assert np.allclose(fit_preferences(pairs, ridge=0.01), [*(weights / scale), 0], atol=1e-5)


@pytest.mark.parametrize("labels, good", [([], True), ([(1, 1), (2, 1)], True), ([(1, 0)], False)])
def test_one_class_or_no_labels(documents, spark, labels, good):
    measured = measure_quality(documents([(1, "a"), (2, None)]))
    model = fit_quality(measured, spark.createDataFrame(labels, "doc_id long, quality int"))
    assert [(r.score >= 0.7) for r in score_quality(measured, model).collect()] == [good, good]
    assert score_quality(measure_quality(documents([])), model).count() == 0
