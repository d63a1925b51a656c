import itertools
import random
import re
import time

import numpy as np

from kestrel.llm.contact_examples import contact_examples
from kestrel.llm.personal_data import (KINDS, TokenField, _chains, decode, example_labels, find_personal_data, fit_field,
                                       neighbour_spans, pattern_labels, pattern_spans, train_field, valid)

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
            "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def texts(count, seed):
    """Invented contact lines: no address, number or card in them is real."""
    draw = random.Random(seed)
    def number(n):
        return "".join(draw.choice("0123456789") for _ in range(n))
    for _ in range(count):
        words = ["lorem", "ipsum", "dolor", number(4), "sit, amet."]
        words += [draw.choice([f"a.{number(2)}@mail{number(1)}.example.com", f"+1 ({number(3)}) 555-{number(4)}",
                               ".".join(str(draw.randrange(256)) for _ in range(4)), "4111 1111 1111 1111"])]
        draw.shuffle(words)
        yield " ".join(words)


def test_patterns_equal_the_plain_ones():
    draw = random.Random(1)
    odd = ["".join(draw.choice("aB1.0@_%+-() 92\n5é") for _ in range(draw.randrange(60))) for _ in range(6000)]
    for text in [*odd, *texts(300, 2), "a@b.c_d@e.f", "1" * 20000 + " 1.2.3.4.5.6.7.8"]:
        plain = [(m.start(), i, m.end()) for i, kind in enumerate(KINDS)
                 for m in re.finditer(PATTERNS[kind], text) if valid(kind, m.group())] if len(text) < 9999 else None
        if plain is not None:
            assert pattern_spans(text) == [(KINDS[i], a, b) for a, i, b in sorted(plain)]
        else:
            assert [s for s in pattern_spans(text) if s[0] == "ip"] == [("ip", 20001, 20008), ("ip", 20009, 20016)]


def test_viterbi_finds_the_best_chain():
    draw = np.random.default_rng(3)
    count = len(KINDS) + 1
    field = TokenField(draw.normal(size=(1 << 13, count)), draw.normal(size=(count, count)))
    chains = [draw.integers(0, 1 << 13, (n, 3)) for n in (1, 4, 5, 2)]
    for features, found in zip(chains, decode(field, chains)):
        score = lambda path: sum(field.emission[f].sum(axis=0)[k] for f, k in zip(features, path)) + sum(
            field.transition[a, b] for a, b in zip(path, path[1:]))
        assert tuple(found) == max(itertools.product(range(count), repeat=len(features)), key=score)


def test_field_learns_and_adds_missed_forms(documents, spark):
    rows = list(enumerate(texts(400, 5)))
    field = fit_field(pattern_labels(documents(rows)))
    probe = [(1, "sit amet 1 (187) 555-8851 lorem"), (2, None), (3, ""), (4, "lorem 2024 ipsum"), (4, rows[0][1])]
    found = find_personal_data(documents(probe).selectExpr("*", "1 as found"), field).collect()
    assert [(s.kind, s.start, s.end) for r in found if r.doc_id == 1 for s in r.added] == [("phone", 9, 25)]
    assert all(not r.added for r in found if r.doc_id != 1) and len(found) == 5
    held_out = find_personal_data(documents(list(enumerate(texts(100, 6)))), field).collect()
    assert all(len(r.found) >= 1 for r in held_out if r.found) and sum(len(r.added) for r in held_out) <= 3


def test_without_labels_nothing_is_added(documents):
    field = train_field([], [])
    assert find_personal_data(documents([]), field).count() == 0
    (row,) = find_personal_data(documents([(None, "1 (187) 555-8851")]), field).collect()
    assert row.added == [] and fit_field(pattern_labels(documents([]))).transition.shape == (5, 5)


def test_neighbours_are_found_one_by_one(documents):
    # invented numbers: the cards are well-known test numbers, the phones have the 555 of fiction
    field = fit_field(pattern_labels(documents(list(enumerate(texts(400, 5))))))
    probe = ["lorem 4111111111111111 5500000000000004 ipsum", "dolor +1 (826) 555-4081 190.137.223.204 sit",
             "lorem 4111 1111 1111 1111 5500 0000 0000 0004 ipsum", "sit amet 1 (187) 555-8851 1 (187) 555-8852 lorem",
             "years " + " ".join(map(str, range(1900, 2000)))]
    found = {r.doc_id: [probe[r.doc_id][s.start:s.end] for s in sorted([*r.found, *r.split, *r.added], key=lambda s: s.start)]
             for r in find_personal_data(documents(list(enumerate(probe))), field).collect()}
    assert found == {0: ["4111111111111111", "5500000000000004"], 1: ["+1 (826) 555-4081", "190.137.223.204"],
                     2: ["4111 1111 1111 1111", "5500 0000 0000 0004"], 3: ["1 (187) 555-8851", "1 (187) 555-8852"], 4: []}


def test_chains_hold_whole_words():
    # an invented address with a long name and a long domain that has no ASCII form
    address = "maximiliane.von.und.zu.musterhausen@bürgermeisteramtsverwaltung.example"
    (chain,) = _chains(f"lorem ipsum {address} dolor")
    assert chain[0].start() <= 12 and chain[-1].end() >= 12 + len(address)
    draw = random.Random(8)
    for _ in range(2000):
        text = "".join(draw.choice("ab.é \n1@" if draw.random() < 0.2 else "abcd ") for _ in range(draw.randrange(200)))
        chains = list(_chains(text))
        edges = [(tokens[0].start(), tokens[-1].end()) for tokens in chains]
        assert all((a == 0 or text[a - 1].isspace()) and (b == len(text) or text[b].isspace()) for a, b in edges)
        assert all(b < c for (_, b), (c, _) in zip(edges, edges[1:]))
        assert all(any(a <= m.start() and m.end() <= b for a, b in edges) for m in re.finditer("[0-9@]+", text))


def test_the_field_finds_forms_that_the_patterns_miss(documents, spark):
    field = fit_field(pattern_labels(documents(list(enumerate(texts(400, 5))))).unionAll(example_labels(spark)))
    held_out = list(contact_examples(600, seed=99))
    marked = {(i, *mark) for i, (_, marks) in enumerate(held_out) for mark in marks}
    rows = find_personal_data(documents([(i, text) for i, (text, _) in enumerate(held_out)]), field).collect()
    spans = lambda *columns: {(r.doc_id, s.kind, s.start, s.end) for r in rows for c in columns for s in r[c]}
    patterns, added = spans("found", "split"), spans("added")
    recall = lambda found: len(found & marked) / len(marked)
    assert recall(patterns) < 0.05 and recall(patterns | added) > 0.9 and len(added & marked) > 0.95 * len(added)


def test_time_follows_the_number_of_findings():
    def seconds(count):
        text = "4111111111111111 5500000000000004 " * count
        began = time.process_time()
        assert len(neighbour_spans(text, pattern_spans(text))) == 2 * count
        return time.process_time() - began
    seconds(100)
    assert seconds(8000) < 10 * max(seconds(2000), 0.01)
