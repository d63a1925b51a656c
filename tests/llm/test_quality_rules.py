import random
from collections import Counter

from kestrel.llm.quality_rules import MEASURES, choose_cutoffs, judge, measure_texts, rejects_few


def expected(text):
    text = text or ""
    words = text.encode().split()
    runs = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if runs[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len(covered))


def test_measures(documents):
    draw = random.Random(1)
    rows = [(i, "".join(draw.choice(["a b c d e ", "é", " ", "\n", "#", "x", "|\n", "long line\n", "\x0b"]) for _ in range(draw.randrange(60))))
            for i in range(300)] + [(400, None), (401, ""), (402, "w " * 5000), (402, "a")]
    found = sorted((r.doc_id, *[r[m] for m in MEASURES]) for r in measure_texts(documents(rows).selectExpr("*", "0 as n_words")).collect())
    assert found == sorted((i, *expected(t)) for i, t in rows)
    assert measure_texts(documents([])).count() == 0


def test_binomial_tail():
    # 0 of n with a rate of 2 % has the probability 0.98 ** n
    assert rejects_few(0, 149, 0.02, 0.05) and not rejects_few(0, 148, 0.02, 0.05)
    assert not rejects_few(0, 0, 0.5, 0.5)
    assert rejects_few(1, 236, 0.02, 0.05) and not rejects_few(1, 235, 0.02, 0.05)


def test_few_good_texts_are_rejected(spark):
    draw = random.Random(3)
    rows = []
    for i in range(12000):
        good = i % 3 > 0
        symbols = draw.randrange(3) if good else draw.randrange(40)
        rows.append((i, draw.choice(["x", None]), int(good), 100, 500, symbols, 0, 0))
    rows.append((-1, "rare", 1, 100, 500, 400, 0, 0))
    rows.append((-2, "rare", 1, 9, 50, 0, 0, 0))
    table = spark.createDataFrame(rows, "doc_id long, lang string, quality int, " + ", ".join(f"{m} long" for m in MEASURES))
    cutoffs = choose_cutoffs(table, "lang", limit=0.05)
    found = judge(table, cutoffs, "lang").collect()
    assert cutoffs["rare"] == {} and {r.doc_id: r.kept for r in found if r.doc_id < 0} == {-1: True, -2: False}
    good = [r.kept for r in found if r.quality and r.doc_id >= 0]
    bad = [r.kept for r in found if not r.quality]
    assert good.count(False) <= 0.05 * len(good) and bad.count(False) > 0.7 * len(bad)
    assert choose_cutoffs(table.limit(0), "lang") == {}


def test_few_labels_still_filter(spark):
    draw = random.Random(4)
    rows = []
    for lang, count in (("many", 2000), ("some", 400), ("few", 60)):
        for i in range(count):
            good = i % 10 > 0
            rows.append((len(rows), lang, int(good), 200, 1000 + draw.randrange(100), 0 if good else draw.randrange(80, 400), 0,
                         draw.choice([0, 0, 0, 0, 0, 0, 0, 0, 0, draw.randrange(40)])))
    rows += [(-1, "unseen", None, 200, 1000, 300, 0, 0), (-2, "unseen", None, 200, 1000, 0, 0, 0)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, quality int, " + ", ".join(f"{m} long" for m in MEASURES))
    found = judge(table, choose_cutoffs(table, "lang"), "lang").collect()
    for lang in ("many", "some", "few"):
        good = [r.kept for r in found if r.lang == lang and r.quality == 1]
        assert good.count(False) <= 0.02 * len(good)
        assert not any(r.kept for r in found if r.lang == lang and r.quality == 0)
    assert {r.doc_id: r.kept for r in found if r.doc_id < 0} == {-1: False, -2: True}
