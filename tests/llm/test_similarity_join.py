import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from kestrel.llm.similarity_join import (BLOCK_SETS, FREQUENT, FREQUENT_BITS, _shingle_counts, _signature_rows, common_shingles,
                                         frequent_shingles, join_similar_texts, linked, packed_steps, shingle_sets,
                                         signatures, unpacked_steps)
from kestrel.llm.text import text_slices


def shingles(text):
    words = [bytes(w).lower() for w in (text or "").encode().split()]
    if len(words) < 4:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + 4]) for i in range(len(words) - 3)}


def expected(rows):
    sets = [(doc_id, shingles(text)) for doc_id, text in rows]
    parent = {doc_id: doc_id for doc_id, _ in rows}
    links = dict.fromkeys(parent, 0)

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, left) in enumerate(sets):
        for b, right in sets[:i]:
            if left and right and 100 * len(left & right) >= 85 * len(left | right):
                links[a] += 1
                links[b] += 1
                high, low = sorted((root(a), root(b)), reverse=True)
                parent[high] = low
    return {doc_id: (len(s), root(doc_id), links[doc_id]) for doc_id, s in sets}


def corpus(seed, count=220):
    """Invented word sequences, many of them light edits of a few bases, with one common passage."""
    draw = random.Random(seed)
    def words(n):
        return [f"W{draw.randrange(900)}" for _ in range(n)]
    bases = [words(draw.choice([5, 9, 14, 30, 80, 300])) for _ in range(12)]
    common = words(30)
    rows = []
    for doc_id in range(count):
        text = list(draw.choice(bases)) if draw.random() < 0.8 else words(draw.randrange(60)) + common
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 5])):
            if text:
                at = draw.randrange(len(text))
                text[at:at + draw.randrange(2)] = words(draw.randrange(2))
        rows.append((doc_id * 3 + 1, " ".join(text)))
    return rows + [(2, None), (5, ""), (8, " \n"), (11, rows[0][1].lower()), (14, "a"), (17, "A")]


def test_equals_brute_force(documents):
    for seed in (1, 2):
        rows = corpus(seed)
        found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in join_similar_texts(documents(rows)).collect()}
        assert found == expected(rows)


@pytest.mark.parametrize("limit, size", [("BLOCK_SHINGLES", 2000), ("BLOCK_SETS", 7)])
def test_families_larger_than_a_block(documents, monkeypatch, limit, size):
    monkeypatch.setattr(f"kestrel.llm.similarity_join.{limit}", size)
    rows = corpus(3, 150)
    found = {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in join_similar_texts(documents(rows)).collect()}
    assert found == expected(rows)


def test_linked_sets_share_a_signature():
    draw = np.random.default_rng(5)
    for _ in range(400):
        size = int(draw.integers(6, 900))
        base = draw.integers(0, 1 << 63, size, dtype=np.uint64)
        kept = base[draw.random(size) < 1 - draw.random() * 0.16]
        other = np.concatenate([kept, draw.integers(0, 1 << 63, int(draw.integers(0, size // 8 + 2)), dtype=np.uint64)])
        common = len(np.intersect1d(base, other))
        if 100 * common < 85 * (len(base) + len(other) - common) or common == len(base) == len(other):
            continue
        rows = np.repeat([0, 1], [len(base), len(other)])
        frequent = draw.random(1 << 22) < draw.choice([0, 0.05, 0.5, 0.95])
        for chosen in (None, frequent):
            owner, found = signatures(rows, np.concatenate([base, other]), 2, 85, chosen)
            assert np.intersect1d(found[owner == 0], found[owner == 1]).size


def test_frequent_shingles_are_counted_over_all_texts(documents):
    texts = ["one passage of many texts"] * FREQUENT + ["another passage of fewer texts"] * (FREQUENT - 1)
    found = frequent_shingles(documents([(i, f"{text} x{i}") for i, text in enumerate(texts)]), 4)
    part, = text_slices(pa.array(["one passage of many texts"]))
    assert np.flatnonzero(found).tolist() == sorted((shingle_sets(part, 4)[1] >> np.uint64(64 - FREQUENT_BITS)).tolist())


def test_signatures_and_counts_travel_packed():
    draw = np.random.default_rng(8)
    texts = pa.array([" ".join(map(str, draw.integers(0, 1 << 40, 600))) for _ in range(6000)])
    shingles = 6000 * 597
    counted = sum(batch.nbytes for batch in _shingle_counts(4)([pa.record_batch([texts], names=["text"])]))
    assert counted < 1.2 * shingles
    rows = _signature_rows(4, 85, np.zeros(1 << (FREQUENT_BITS - 3), np.uint8).tobytes())
    signed = [batch for batch in rows([pa.record_batch([pa.array(range(6000)), texts], names=["doc_id", "text"])])
              if batch["signatures"].null_count == 0]
    assert sum(b.nbytes for b in signed) < 14 * sum(len(b["set_keys"].flatten()) for b in signed)


def test_packed_steps_give_the_same_runs():
    runs = [[0, 0, 254, 255, 765, 765], [1 << 18], [3, 4], [510]]
    packed, ends = packed_steps(np.concatenate(runs), np.cumsum([0] + [len(run) for run in runs]))
    assert [unpacked_steps(packed[a:b].tobytes()).tolist() for a, b in zip(ends[:-1], ends[1:])] == runs


def test_common_shingles_of_rare_and_widespread_ones():
    draw = np.random.default_rng(6)
    sets = [np.unique(np.concatenate([draw.integers(0, 20, 6), draw.integers(100, 900, 12)])).astype(np.uint64) for _ in range(400)]
    common = common_shingles(sets)
    for i, j in draw.integers(0, 400, (500, 2)):
        assert i == j or common[i, j] == len(np.intersect1d(sets[i], sets[j]))


def test_two_full_blocks_of_short_sets_take_little_memory():
    draw = np.random.default_rng(7)
    sets = [np.unique(np.append(np.arange(7), draw.integers(100, 1 << 40, 1))).astype(np.uint64) for _ in range(2 * BLOCK_SETS)]
    tracemalloc.start()
    found = linked(sets, 70)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.sum() == len(sets) * (len(sets) - 1) and peak < 300e6


def test_odd_tables(documents):
    assert join_similar_texts(documents([])).count() == 0
    same = documents([(None, "a b"), (1, "a b"), (1, "a b"), (None, "c"), (None, None)]).selectExpr("*", "1 as component", "2 as set_key")
    assert sorted(map(str, map(tuple, join_similar_texts(same).collect()))) == [
        "(1, 1, 1, 2)", "(1, 1, 1, 2)", "(None, 0, None, 0)", "(None, 1, 1, 2)", "(None, 1, None, 0)"]


def test_rows_without_or_with_repeated_identifiers_are_linked(documents):
    text = " ".join(f"w{i}" for i in range(200))
    other = " ".join(f"v{i}" for i in range(200))
    rows = [(None, text), (None, text + " x"), (5, other), (5, other + " y"), (5, text + " z"), (3, other + " q"), (None, text)]
    found = sorted(str((r.doc_id, r.component_id, r.n_links)) for r in join_similar_texts(documents(rows)).collect())
    assert found == sorted(map(str, [(None, 5, 3)] * 3 + [(5, 5, 3)] + [(5, 3, 2)] * 2 + [(3, 3, 2)]))
    lost = [(None, text), (None, text + " x"), (None, other)]
    assert sorted(r.n_links for r in join_similar_texts(documents(lost)).collect()) == [0, 1, 1]
