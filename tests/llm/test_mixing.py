import random

import pytest

from kestrel.llm.mixing import fit_domains, fit_rates, with_rates

WORDS = {"a": ["alpha", "ante", "aura"], "b": ["bravo", "bella", "bond"], "c": ["cello", "cyan", "cord"]}


@pytest.fixture
def corpus(spark):
    """Invented texts of three domains with their own words, and a few mixed ones."""
    draw = random.Random(2)
    rows = []
    for doc_id in range(600):
        domain = draw.choices("abc", [6, 3, 1])[0]
        other = draw.choice("abc") if draw.random() < 0.1 else domain
        words = [draw.choice(WORDS[draw.choice([domain, other])] + ["the", "of"]) for _ in range(draw.randrange(5, 60))]
        rows.append((doc_id, " ".join(words), domain))
    return spark.createDataFrame(rows, "doc_id long, text string, domain string")


def test_expected_tokens_match_targets(corpus):
    model = fit_domains(corpus, "domain", list("abc"))
    plan = fit_rates(corpus, model, {"a": 0.4, "b": 0.3, "c": 0.3})
    found = with_rates(corpus, plan).collect()
    totals = {d: sum(r.n_tokens * r.rate for r in found if r.domain == d) for d in "abc"}
    for domain, weight in {"a": 0.4, "b": 0.3, "c": 0.3}.items():
        assert abs(totals[domain] / sum(totals.values()) - weight) < 0.02
    assert all(r.rate >= 0 and abs(r.copies - r.rate) <= 1 for r in found)
    assert abs(sum(r.n_tokens * (r.copies - r.rate) for r in found)) < 0.1 * sum(totals.values())


def test_odd_tables(corpus, documents):
    model = fit_domains(corpus, "domain", list("abc"))
    empty = documents([])
    assert with_rates(empty, fit_rates(empty, model, {"a": 1})).count() == 0
    rows = documents([(None, "alpha"), (1, None), (1, ""), (2, "bravo")]).selectExpr("*", "'x' as rate")
    found = with_rates(rows, fit_rates(rows, fit_domains(rows, "text", ["z"]), {"z": 1})).collect()
    assert sorted((r.n_tokens, round(r.rate, 3)) for r in found) == [(0, 1), (0, 1), (1, 1), (1, 1)]
