import random

from kestrel.llm.substring_dedup import remove_repeated_passages

WINDOW = 20


def expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = set()
        for start in range(len(words) - WINDOW + 1):
            window = tuple(words[start:start + WINDOW])
            if window in seen:
                gone.update(range(start, start + WINDOW))
            seen.add(window)
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def corpus(seed):
    """Invented word sequences with shared passages, copies and periodic runs."""
    draw = random.Random(seed)
    def words(n, vocabulary):
        return [f"w{draw.randrange(vocabulary)}" for _ in range(n)]
    passages = [words(draw.choice([19, 20, 21, 45, 80]), 400) for _ in range(6)]
    rows = []
    for doc_id in range(120):
        parts = []
        for _ in range(draw.randrange(1, 5)):
            parts += draw.choice([words(draw.randrange(40), 400), draw.choice(passages), ["a", "b"] * draw.randrange(30)])
        rows.append((doc_id, draw.choice([" ", "\n", " \t "]).join(parts)))
    return rows + [(500, None), (501, ""), (502, rows[5][1]), (503, "x " * 700), (504, "é ü " * 3)]


def test_equals_brute_force(documents):
    for seed in (1, 2):
        rows = corpus(seed)
        found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text)
                 for r in remove_repeated_passages(documents(rows)).collect()}
        assert found == expected(rows)


def test_factors_copy_from_earlier_places(documents):
    rows = corpus(3)
    texts = {doc_id: (text or "").split() for doc_id, text in rows}
    count = 0
    for row in remove_repeated_passages(documents(rows)).collect():
        for f in row.factors:
            source = texts[f.source_id][f.source_start:f.source_start + f.length]
            assert source == texts[row.doc_id][f.start:f.start + f.length]
            assert f.length >= WINDOW and (f.source_id, f.source_start) < (row.doc_id, f.start)
            count += 1
    assert count > 50


def test_odd_rows(documents, spark):
    text = " ".join(f"w{i}" for i in range(30))
    frame = documents([(None, text), (1, text), (1, text), (2, text)]).selectExpr("*", "1 as hits", "2 as n_words")
    found = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_passages(frame).collect())
    assert found == [(0, 0), (1, 0), (1, 0), (2, 30)]
    assert remove_repeated_passages(documents([])).count() == 0
