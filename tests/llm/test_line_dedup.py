import random

from kestrel.llm.line_dedup import remove_repeated_lines


def expected(rows):
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        gone = set()
        for i in range(len(lines) - 2):
            run = tuple(lines[i:i + 3])
            if run in seen:
                gone.update(range(i, i + 3))
            seen.add(run)
        out[doc_id] = len(lines), len(gone), "\n".join(line for i, line in enumerate(lines) if i not in gone)
    return out


def test_equals_brute_force(documents):
    draw = random.Random(1)
    passage = ["one", "two", "", "four"]
    rows = []
    for i in range(200):
        lines = [f"l{draw.randrange(12)}" for _ in range(draw.randrange(9))]
        rows.append((i, "\n".join(lines + draw.choice([[], passage, passage[1:]]) + ["x"] * draw.randrange(6))))
    rows += [(300, None), (301, ""), (302, "\n\n\n"), (303, rows[3][1]), (304, "y\n" * 3000)]
    found = {r.doc_id: tuple(r)[1:] for r in remove_repeated_lines(documents(rows)).collect()}
    assert found == expected(rows)


def test_odd_tables(documents):
    assert remove_repeated_lines(documents([])).count() == 0
    frame = documents([(None, "a\nb\nc"), (1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nc")]).selectExpr("*", "1 as lines", "2 as hash")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_repeated_lines(frame).collect()) == [(0, 0), (1, 0), (1, 0), (2, 3)]
