"""Order-preserving packing of token streams into fixed windows by dynamic programming.

Texts follow one another as they are stored, each closed by an end token, and the stream is
cut into windows of at most ``window`` tokens.  Cuts fall at the end of a text or of a
sentence; where these lie far apart, every ``FORCED_STEP`` tokens as well, at a high price.  The cuts chosen have the least sum
of padding and penalties for splitting a text.  The best predecessor of a cut is the smallest
value among those one window back, which a monotone queue yields in constant time.

Each task packs the texts it reads, a bounded block of tokens at a time, and hands the
unfinished window on to the next block.  What is left at a task's end is cut into lengths that are
powers of two, which need no padding.  Nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import os
from collections import deque
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from kestrel.llm.tables import text_rows
from kestrel.llm.token_counts import byte_symbols

END_ID = 0
BLOCK_TOKENS = 1 << 18
#: What a cut inside a text costs, in tokens of padding.  One in mid-sentence is only made where it saves much, or
#: where a sentence exceeds the window.
SENTENCE_PENALTY = 2
FORCED_PENALTY = 160
FORCED_STEP = 16

#: How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_PIECES = pa.schema([(name, pa.int64()) for name in
                     ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")])


@functools.lru_cache(maxsize=2)
def _encoding(tokenizer: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The vocabulary of a tokenizer file, and which ids end a sentence."""
    spec = json.loads(tokenizer)
    values = {symbol: byte for byte, symbol in enumerate(byte_symbols())}
    ranks = {bytes(map(values.__getitem__, token)): i for token, i in spec["model"]["vocab"].items()}
    special = {token["content"]: token["id"] for token in spec["added_tokens"]}
    ends = np.zeros(max([*ranks.values(), *special.values()]) + 1, bool)
    ends[[i for token, i in ranks.items() if token.endswith((b".", b"!", b"?", b"\n"))]] = True
    return tiktoken.Encoding("file", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special), ends


def best_cuts(positions: np.ndarray, penalties: np.ndarray, window: int) -> list[int]:
    """Positions to cut at, from the first on, so that padding and penalties are least.

    ``positions`` rise from the start by at most ``window`` and the last is the stream's end so far.  The final window stays
    open: the result ends with a cut from which the end is in reach.
    """
    places, penalties = positions.tolist(), penalties.tolist()
    back, worth = [0] * len(places), [places[0]] + [0] * (len(places) - 1)
    queue = deque([0])  # cuts in reach, by rising worth (cost so far + position)
    for k in range(1, len(places)):
        while places[k] - places[queue[0]] > window:
            queue.popleft()
        back[k] = best = queue[0]
        # cost = worth of the predecessor + window - position + penalty
        worth[k] = worth[best] + window + penalties[k]
        if k < len(places) - 1:
            while queue and worth[queue[-1]] >= worth[k]:
                queue.pop()
            queue.append(k)
    cuts, k = [], back[-1]
    while k:
        cuts.append(places[k])
        k = back[k]
    return [places[0], *reversed(cuts)]


class _Stream:
    """Tokens not yet in a finished window, with the texts they belong to."""

    def __init__(self, window: int, sentence_ends: np.ndarray, first_sequence: int):
        self.window, self.sentence_ends, self.sequence = window, sentence_ends, first_sequence
        self.ids: list[np.ndarray] = []
        self.docs: list[tuple[int | None, int, int]] = []  # identifier, start in the stream, tokens
        self.size = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append((doc_id, self.size, len(ids)))
        self.ids.append(ids)
        self.size += len(ids)

    def _candidates(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        penalties = np.full(len(ids) + 1, -1, np.int64)
        penalties[1:][self.sentence_ends[ids]] = SENTENCE_PENALTY
        penalties[[start + count for _, start, count in self.docs]] = 0
        penalties[[0, -1]] = 0
        known = np.flatnonzero(penalties >= 0)
        gaps = np.diff(known) - 1
        steps = gaps // FORCED_STEP
        forced = np.repeat(known[:-1], steps) + FORCED_STEP * (
            np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1)
        penalties[forced] = FORCED_PENALTY
        places = np.flatnonzero(penalties >= 0)
        return places, penalties[places]

    def pieces(self, last: bool = False) -> pa.RecordBatch:
        """Finish windows and return their pieces; the rest of the stream stays, unless it is the last."""
        ids = np.concatenate(self.ids).astype("<u4") if self.ids else np.zeros(0, "<u4")
        cuts = best_cuts(*self._candidates(ids), self.window) if len(ids) else [0]
        if last:
            rest = len(ids) - cuts[-1]
            for bit in reversed(range(rest.bit_length())):
                if rest >> bit & 1:
                    cuts.append(cuts[-1] + (1 << bit))
        end = cuts[-1]
        starts = np.array([start for _, start, _ in self.docs], np.int64)
        bounds = np.unique(np.concatenate([cuts, starts[(starts > 0) & (starts < end)]]).astype(np.int64))
        begin, length = bounds[:-1], np.diff(bounds)
        doc = np.searchsorted(starts, begin, "right") - 1
        window = np.searchsorted(cuts, begin, "right") - 1
        view = memoryview(ids.tobytes())
        sums = [crc32(view[4 * a:4 * (a + n)]) for a, n in zip(begin.tolist(), length.tolist())]
        columns = [pa.array([self.docs[i][0] for i in doc.tolist()], pa.int64()), begin - starts[doc] if len(doc) else begin,
                   length, sums, [self.docs[i][2] for i in doc.tolist()], self.sequence + window,
                   begin - np.array(cuts, np.int64)[window]]
        self.sequence += len(cuts) - 1
        self.ids, self.size = [ids[end:]], len(ids) - end
        self.docs = [(i, start - end, count) for i, start, count in self.docs if start + count > end]
        return pa.record_batch([pa.array(column, pa.int64()) for column in columns], schema=_PIECES)


def pack_texts(docs: DataFrame, tokenizer_file: str | None = None, window: int = 1024, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """Pack all texts into sequences of at most ``window`` tokens, a power of two.

    Returns a row per piece: ``doc_id``, ``start`` and ``length`` within the text's tokens, ``ids_crc32`` of its ids as
    little-endian 32-bit numbers, ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence.  A null or empty
    text is just its end token.  Null and repeated identifiers are passed on.  ``tokenizer_file`` defaults to
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; special strings in a text become their tokens.
    Sequence numbers carry the number of the task in their upper bits.  Other columns are ignored.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sentence_ends = _encoding(tokenizer)
        stream = _Stream(window, sentence_ends, TaskContext.get().partitionId() << 36)
        end = np.array([END_ID], np.uint32)
        for batch in batches:
            for doc_id, text in zip(*batch.columns):
                ids = encoding.encode_to_numpy(text.as_py() or "", allowed_special="all")
                stream.add(doc_id.as_py(), np.concatenate([ids, end]))
                if stream.size >= BLOCK_TOKENS:
                    yield stream.pieces()
        yield stream.pieces(last=True)

    return text_rows(docs, id_column, text_column).mapInArrow(
        run, ", ".join(f"{name} long" for name in _PIECES.names))
