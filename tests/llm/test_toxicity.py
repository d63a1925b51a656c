import random

import numpy as np

from kestrel.llm.toxicity import fit_toxicity, score_toxicity


def corpus(count, seed):
    """Invented words; label 1 marks made-up insults, some of them misspelt."""
    draw = random.Random(seed)
    insults = ["blorkhead", "snivelwort", "gruntbucket"]
    rows = []
    for doc_id in range(count):
        label = doc_id % 3 == 0
        words = ["".join(draw.choice("aeioustrnlm") for _ in range(draw.randrange(2, 8))) for _ in range(60)]
        for _ in range(3 * label):
            word = draw.choice(insults)
            words[draw.randrange(60)] = word.upper() if draw.random() < 0.3 else word + draw.choice(["", "s", "x"])
        rows.append((doc_id, " ".join(words), int(label)))
    return rows


def test_held_out_accuracy_and_misspellings(documents, spark):
    rows = corpus(900, 1)
    docs = documents([r[:2] for r in rows])
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5] + [(None, 1), (2, None)], "doc_id long, toxic int")
    model = fit_toxicity(docs, labels)
    scores = {r.doc_id: r.score for r in score_toxicity(docs, model).collect()}
    held = [(scores[i] >= 0.5) == bool(label) for i, _, label in rows if i % 5 == 0]
    assert np.mean(held) > 0.95
    odd = score_toxicity(documents([(1, None), (2, ""), (3, "lo se blorkheadz ta mi"), (3, "lo se ta mi")])
                         .selectExpr("*", "'x' as score"), model)
    found = [(r.doc_id, r.text, r.score) for r in odd.collect()]
    assert len(found) == 4 and all(0 <= score <= 1 for *_, score in found)
    assert max(found, key=lambda r: r[2])[1] == "lo se blorkheadz ta mi"


def test_without_labels_nothing_is_toxic(documents, spark):
    docs = documents([(1, "a"), (2, None)])
    model = fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score < 0.5 for r in score_toxicity(docs, model).collect()] == [True, True]
    assert score_toxicity(documents([]), model).count() == 0
