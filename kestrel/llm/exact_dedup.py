"""Exact deduplication: full texts inserted into Patricia tries that remember one owner each.

Texts are dealt out by length and content hash, so equal texts meet in one task.  Each batch
first merges its own copies in a trie, so a text with millions of copies is shuffled once
per batch.  A task then reads its texts ordered by length and hash into another trie.  When that holds enough
and the next length or hash begins, its texts have no further copies: they are written out and
dropped.  So memory holds one bounded trie at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import text_rows

#: Bytes that the texts of a trie may take when they are written out; a full trie makes room first.
TRIE_BYTES = 16 << 20


class _Node:
    __slots__ = ("label", "children", "owner", "copies")

    def __init__(self, label: bytes, owner: int | None = None, copies: int = 0):
        self.label, self.children, self.owner, self.copies = label, {}, owner, copies


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


class PatriciaTrie:
    """A compressed radix trie of byte strings; terminal nodes hold the owner and number of copies.

    ``size`` counts the bytes of all texts in full, as ``items`` gives them.  An owner of None yields to any other.
    """

    def __init__(self, better: Callable[[int, int], int] = min):
        self.root, self.better, self.size = _Node(b""), better, 0

    def add(self, text: bytes, owner: int | None, copies: int = 1) -> None:
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], owner, copies)
                self.size += len(text)
                return
            if not text.startswith(child.label, at):
                same = _common(child.label, text[at:at + len(child.label)])
                upper = _Node(child.label[:same])
                child.label = child.label[same:]
                upper.children[child.label[0]] = child
                node.children[text[at]] = child = upper
            node, at = child, at + len(child.label)
        if not node.copies:
            self.size += len(text)
        if owner is not None:
            node.owner = owner if node.owner is None else self.better(node.owner, owner)
        node.copies += copies

    def items(self) -> Iterator[tuple[bytes, int | None, int]]:
        """(text, owner, copies) of every terminal node."""
        waiting = [(self.root, b"")]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.copies:
                yield text, node.owner, node.copies
            waiting.extend((child, text) for child in node.children.values())


def _written(trie: PatriciaTrie) -> pa.RecordBatch:
    texts, owners, copies = zip(*trie.items()) if trie.root.children or trie.root.copies else ((), (), ())
    return pa.record_batch([pa.array(texts, pa.binary()), pa.array(owners, pa.int64()), pa.array(copies, pa.int64())],
                           names=["text", "keep_id", "copies"])


def _batch_owners(better: Callable[[int, int], int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = PatriciaTrie(better)
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                if trie.size > TRIE_BYTES:
                    yield _written(trie)
                    trie = PatriciaTrie(better)
                trie.add(text.as_py(), doc_id.as_py())
        yield _written(trie)

    return run


def _final_owners(better: Callable[[int, int], int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = PatriciaTrie(better), None
        for batch in batches:
            for length, digest, text, owner, copies in zip(*batch.columns):
                group = length.as_py(), digest.as_py()
                if group != last and trie.size > TRIE_BYTES:
                    yield _written(trie)
                    trie = PatriciaTrie(better)
                trie.add(text.as_py(), owner.as_py(), copies.as_py())
                last = group
        yield _written(trie)

    return run


def exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "smallest") -> DataFrame:
    """The row that stays of each group of byte-identical texts.

    ``keep`` is "smallest" or "largest" identifier.  Returns per row ``doc_id``, ``keep_id``, ``group_size``,
    ``kept`` and ``text_sha256`` of the text.  Null counts as empty.  Rows that repeat an identifier count as copies, and
    all of them are marked kept if it stays.  So do rows without one, which stay only where no copy has one.  Other
    columns are ignored.
    """
    better = {"smallest": min, "largest": max}[keep]
    rows = text_rows(docs, id_column, text_column).select(
        "doc_id", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("text"))
    groups = (rows.mapInArrow(_batch_owners(better), "text binary, keep_id long, copies long")
              .select(F.octet_length("text").alias("length"), F.xxhash64("text").alias("hash"), "text", "keep_id", "copies")
              .repartition("length", "hash").sortWithinPartitions("length", "hash")
              .mapInArrow(_final_owners(better), "text binary, keep_id long, copies long")
              .select(F.sha2("text", 256).alias("text_sha256"), "keep_id", F.col("copies").alias("group_size")))
    return (rows.select("doc_id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
