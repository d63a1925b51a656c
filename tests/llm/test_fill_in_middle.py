import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kestrel.llm.boundaries import ArrayContainer, BitmapContainer, BoundarySet, RunContainer, container
from kestrel.llm.fill_in_middle import fill_in_middle, restored_text


@pytest.mark.parametrize("kind, positions", [
    (ArrayContainer, np.arange(0, 60000, 997)),
    (BitmapContainer, np.flatnonzero(np.random.default_rng(1).random(65536) < 0.4)),
    (RunContainer, np.concatenate([np.arange(5, 20000), np.arange(30000, 65536)])),
])
def test_each_container_selects_every_member(kind, positions):
    held = container(positions)
    assert isinstance(held, kind)
    assert [held.select(k) for k in range(len(positions))] == positions.tolist()


@settings(max_examples=60, deadline=None)
@given(st.sets(st.integers(0, 400000)), st.integers(0, 200000), st.integers(0, 70000))
def test_boundary_set_equals_a_sorted_list(members, start, length):
    members = sorted(members | set(range(start, start + length)))
    held = BoundarySet(np.array(members, np.int64))
    assert len(held) == len(members)
    for k in {0, len(members) // 3, len(members) // 2, len(members) - 1} & set(range(len(members))):
        assert held.select(k) == members[k]
    with pytest.raises(IndexError):
        held.select(len(members))


def by_hand(doc_id, text, seed, percent, first):
    """The same rearrangement over characters, with a regular expression for the lines."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    low, high = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:low]), "".join(lines[low:high]), "".join(lines[high:])
    if h[3] % 100 < first:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("percent, first", [(100, 50), (60, 0), (0, 100)])
def test_equals_the_rearrangement_by_hand_and_restores(documents, percent, first):
    texts = [None, "", "\n", "\n\n\n", "one line", "one line\n", "a\nb\nc\nd", "ä\n€uro\r\n😀\n x\x00y", "has <P> inside\nit",
             "ends with <", "<S\n<M\n<P\n>S>\n", "same\nsame\nsame\n", "line\n" * 70000, "\n" * 140000, "w " * 300000]
    rows = [(i, text) for i, text in enumerate(texts * 3)] + [(None, "no\nname\n"), (None, "no\nname\n"), (5, "again\nb\n")]
    made = fill_in_middle(documents(rows).selectExpr("*", "'x' as output", "1 as source"), 7, percent, first)
    assert made.columns == ["doc_id", "text", "source", "n", "form", "prefix_chars", "middle_chars", "output"]
    found = made.withColumn("restored", restored_text(made.output, made.form)).collect()
    assert len(found) == len(rows)
    for row in found:
        assert tuple(row)[3:8] == by_hand(row.doc_id, row.text, 7, percent, first)
        assert row.restored == (row.text or "")


def test_no_rows(documents):
    assert fill_in_middle(documents([]), 7).count() == 0
