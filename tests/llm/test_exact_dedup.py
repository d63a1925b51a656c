import hashlib
import random

import pyarrow as pa

from kestrel.llm.exact_dedup import PatriciaTrie, _batch_owners, exact_copies


def test_trie_gives_back_what_it_was_given():
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab") for _ in range(draw.randrange(9))).encode() for _ in range(500)]
    trie, owners = PatriciaTrie(), {}
    for i, text in enumerate(texts):
        trie.add(text, i)
        owners.setdefault(text, []).append(i)
    assert sorted(trie.items()) == sorted((t, min(ids), len(ids)) for t, ids in owners.items())


def test_every_row_names_its_owner(documents, monkeypatch):
    monkeypatch.setattr("kestrel.llm.exact_dedup.TRIE_BYTES", 200)
    draw = random.Random(3)
    rows = [(i, draw.choice([None, "", " ", "é" * 50, "A", "a", "x" * 3000, "x" * 3001, f"t{draw.randrange(40)}"])) for i in range(400)]
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    for keep, choose in (("smallest", min), ("largest", max)):
        found = {r.doc_id: tuple(r)[1:] for r in exact_copies(documents(rows), keep=keep).collect()}
        assert found == {i: (choose(g := groups[t or ""]), len(g), i == choose(g), hashlib.sha256((t or "").encode()).hexdigest())
                         for i, t in rows}


def test_a_trie_counts_the_bytes_it_writes(documents, monkeypatch):
    trie = PatriciaTrie()
    for i in range(300):
        trie.add(b"p" * 1000 + str(i % 200).encode(), i)
    assert trie.size == sum(len(text) for text, *_ in trie.items())

    monkeypatch.setattr("kestrel.llm.exact_dedup.TRIE_BYTES", 10_000)
    texts = pa.array([b"p" * 1000 + str(i % 50).encode() for i in range(400)])
    batch = pa.record_batch([pa.array(range(400)), texts], names=["doc_id", "text"])
    written = list(_batch_owners(min)(iter([batch])))
    assert len(written) > 5 and max(sum(map(len, part.column(0).to_pylist())) for part in written) < 12_000
    assert sum(sum(part.column(2).to_pylist()) for part in written) == 400


def test_odd_tables(documents):
    assert exact_copies(documents([])).count() == 0
    frame = documents([(None, "a"), (1, "a"), (1, "a"), (2, "a"), (None, None), (None, "")]).selectExpr("*", "1 as length", "2 as keep_id")
    assert sorted(map(str, ((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(frame).collect()))) == [
        "(1, 1, 4, True)", "(1, 1, 4, True)", "(2, 1, 4, False)", "(None, 1, 4, False)", "(None, None, 2, True)", "(None, None, 2, True)"]
