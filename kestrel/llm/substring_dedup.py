"""Substring deduplication by relative Lempel-Ziv parsing against an index of reference blocks.

A *window* is ``window`` consecutive words of one text.  Each text is cut into reference
blocks at content-defined places: consecutive windows that share their leftmost smallest
word group (the anchor) form one block of at most ``window - ANCHOR_WORDS + 1`` windows, so
equal passages are cut alike wherever they stand.  The index keeps the earliest occurrence
of each block.  Later occurrences copy from it; where a block is new but its anchor is not,
as at the edges of a copied passage, its windows are looked up one by one.  The parse
then walks each text and joins hits that copy from one place into maximal factors.  Every
window that occurs earlier is inside a factor, and nothing else is.

Repeats inside one batch are answered there and only the earliest row of a block is
shuffled, so a passage with millions of copies costs one row per batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.tables import stored, text_rows
from kestrel.llm.text import hash_runs, hash_words, mix, split_words, text_slices

ANCHOR_WORDS = 8
_SECOND = 0xC2B2AE3D27D4EB4F  # any odd number
_PLACE = 256  # a place is start * _PLACE + number of windows

_ROWS = pa.schema([("anchor", pa.int64()), ("block", pa.int64()), ("doc_id", pa.int64()),
                   ("place", pa.int64()), ("source_place", pa.int64())])
_ROWS_DDL = "anchor long, block long, doc_id long, place long, source_place long"
FACTORS_DDL = "array<struct<start:long,length:long,source_id:long,source_start:long>>"


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    rest = size - reach
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _first_of_each(keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For every row, the row that comes first by (doc, place) among those with its key."""
    order = np.lexsort((places, docs, keys))
    new = np.ones(len(keys), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    first = np.empty(len(keys), np.int64)
    first[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return first


def _rows(anchor, block, docs, places) -> pa.RecordBatch:
    """One index row for each distinct block, and a finished hit for each repeat within the batch.

    A hit carries its source in ``block`` and ``source_place``; its anchor only spreads rows.
    """
    first = _first_of_each(block, docs, places)
    repeat = first != np.arange(len(first))
    anchor = np.where(repeat, mix(docs.astype(np.uint64)).view(np.int64), anchor)
    return pa.record_batch([
        pa.array(anchor), pa.array(np.where(repeat, docs[first], block)), pa.array(docs),
        pa.array(places), pa.array(places[first], mask=~repeat)], schema=_ROWS)


def _blocks(window: int):
    span = window - ANCHOR_WORDS + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                if len(words.starts) < window:
                    continue
                hashes = hash_words(part.data, words)
                groups = hash_runs(hashes, ANCHOR_WORDS)
                # the low bits hold the group's index, so the smallest value names the leftmost
                bits = np.uint64(int(len(groups)).bit_length())
                ranked = (groups >> bits << bits) | np.arange(len(groups), dtype=np.uint64)
                count = len(hashes) - window + 1
                lowest = _sliding_min(ranked[:count + span - 1], span)
                at = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                whole, owner = words.whole(window)[:count], words.owner()
                start = np.flatnonzero(whole)
                if not len(start):
                    continue
                new = np.ones(len(start), bool)
                new[1:] = (at[start][1:] != at[start][:-1]) | (owner[start][1:] != owner[start][:-1])
                head = np.flatnonzero(new)
                size = np.diff(np.append(head, len(start)))
                # a block is known by its first and last window and its length
                windows = hash_runs(hashes, window)
                begin = start[head]
                block = mix(windows[begin] * np.uint64(3) + mix(windows[begin + size - 1]) + size.astype(np.uint64))
                row = owner[begin]
                yield _rows(groups[at[begin]].view(np.int64), block.view(np.int64),
                            ids[part.first_row + row].astype(np.int64),
                            (begin - words.first[row]) * _PLACE + size)

    return run


def _single_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            places = batch.column(2)
            for part in text_slices(batch.column(1)):
                words = split_words(part)
                hashes = hash_words(part.data, words)
                # two hashes of each window: with 128 bits, different ones do not meet by chance
                windows, second = hash_runs(hashes, window), hash_runs(mix(hashes * np.uint64(_SECOND)), window)
                chosen = places.slice(part.first_row, len(part))
                flat = chosen.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
                row = np.repeat(np.arange(len(part)), chosen.value_lengths().to_numpy(zero_copy_only=False))
                size = flat % _PLACE
                step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
                start, row = np.repeat(flat // _PLACE, size) + step, np.repeat(row, size)
                at = words.first[row] + start
                yield _rows(second[at].view(np.int64), windows[at].view(np.int64), ids[part.first_row + row].astype(np.int64), start * _PLACE + 1)

    return run


def _against_first(rows: DataFrame) -> DataFrame:
    """Mark each row with the earliest row of its block, and whether its anchor has other blocks."""
    same = Window.partitionBy("anchor", "block")
    anchor = Window.partitionBy("anchor")
    return (rows.repartition("anchor").sortWithinPartitions("anchor", "block")
            .withColumn("first", F.min(F.struct("doc_id", "place")).over(same))
            .withColumn("several", F.min("block").over(anchor) != F.max("block").over(anchor))
            .withColumn("local", F.col("source_place").isNotNull())
            .withColumn("later", F.struct("doc_id", "place") != F.col("first"))
            .filter("local or later or several")
            .select("doc_id", "place", (F.col("local") | F.col("later")).alias("hit"),
                    F.when(F.col("local"), F.col("block")).otherwise(F.col("first.doc_id")).alias("source_id"),
                    F.coalesce("source_place", "first.place").alias("source_place")))


def _parse(start, size, source, source_start, window: int) -> list[np.ndarray]:
    """Greedy left-to-right factors: hits that go on copying from one place become one factor."""
    order = np.argsort(start, kind="stable")
    start, size, source, source_start = (x[order] for x in (start, size, source, source_start))
    new = np.ones(len(start), bool)
    new[1:] = ((start[1:] != start[:-1] + size[:-1]) | (source[1:] != source[:-1])
               | (source_start[1:] - start[1:] != source_start[:-1] - start[:-1]))
    head = np.flatnonzero(new)
    last = np.append(head[1:], len(start)) - 1
    return [start[head], start[last] + size[last] - 1 + window - start[head], source[head], source_start[head]]


def _kept(window: int):
    fields = [("start", pa.int64()), ("length", pa.int64()), ("source_id", pa.int64()), ("source_start", pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits = batch.column(2)
            n_words, n_removed, texts, factors = [], [], [], []
            for row, text in enumerate(batch.column(1)):
                words = (text.as_py() or "").encode().split()
                found, removed = [], 0
                if hits[row].is_valid:
                    flat = hits[row].values
                    place, source, at = (flat.field(i).to_numpy(zero_copy_only=False) for i in range(3))
                    parsed = _parse(place // _PLACE, place % _PLACE, source, at // _PLACE, window)
                    edge = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edge, parsed[0], 1)
                    np.add.at(edge, parsed[0] + parsed[1], -1)
                    covered = np.cumsum(edge[:-1]) > 0
                    removed = int(covered.sum())
                    words_kept = [w for w, gone in zip(words, covered.tolist()) if not gone]
                    found = [dict(zip(("start", "length", "source_id", "source_start"), map(int, f)))
                             for f in zip(*parsed)]
                else:
                    words_kept = words
                n_words.append(len(words))
                n_removed.append(removed)
                texts.append(b" ".join(words_kept).decode())
                factors.append(found)
            yield pa.record_batch([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                                   pa.array(texts, pa.string()), pa.array(factors, pa.list_(pa.struct(fields)))],
                                  names=["doc_id", "n_words", "n_removed", "kept_text", "factors"])

    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 20) -> DataFrame:
    """Remove every word that lies in a window whose words also start earlier in the corpus.

    Earlier means a smaller identifier, or an earlier start in the same text; windows are
    judged on the input.  ``window`` is 8 to 250 words.  Returns per row ``doc_id``, ``n_words``,
    ``n_removed``, ``kept_text`` (kept words joined by one space) and ``factors`` (word spans
    with the place they copy from).  Null and empty texts have no words.  Rows without an
    identifier come back whole.  Rows that repeat an identifier count as one text
    standing at one place, so they do not remove each other.  Other columns are ignored.
    """
    if not ANCHOR_WORDS <= window <= 250:
        raise ValueError(f"a window has {ANCHOR_WORDS} to 250 words, not {window}")
    texts = text_rows(docs, id_column, text_column)
    known = texts.filter("doc_id is not null")
    blocks = stored(_against_first(known.mapInArrow(_blocks(window), _ROWS_DDL)), "blocks")
    unsure = (blocks.filter("not hit").groupBy("doc_id")
              .agg(F.collect_set("place").alias("places")))
    edges = _against_first(known.join(unsure, "doc_id").select("doc_id", "text", "places")
                           .mapInArrow(_single_windows(window), _ROWS_DDL)).filter("hit")
    hits = (blocks.filter("hit").unionByName(edges).groupBy("doc_id")
            .agg(F.collect_list(F.struct("place", "source_id", "source_place")).alias("hits")))
    return texts.join(hits, "doc_id", "left").select("doc_id", "text", "hits").mapInArrow(
        _kept(window), f"doc_id long, n_words long, n_removed long, kept_text string, factors {FACTORS_DDL}")
