"""Token counts by byte-pair merging, without producing tokens.

Reads a tokenizer file with word ends (a BPE model whose words close with a suffix, lower
case, text split by a pattern).  A word starts as its bytes; the adjacent pair of lowest rank merges, again
and again, and the number of tokens is the number of first symbols less the merges.  The
pairs wait in a heap and the symbols form a linked list, so a word of n symbols takes O(n log n).
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.tables import text_rows

#: Distinct words whose counts a worker remembers at once.
REMEMBERED_WORDS = 1 << 19
_AT = (1 << 32) - 1


def byte_symbols() -> list[str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(byte if byte in shown else next(hidden)) for byte in range(256)]


class WordCounts(dict):
    """Number of tokens of each white-space-separated word, worked out when first asked for."""

    def __init__(self, tokenizer: bytes):
        super().__init__()
        spec = json.loads(tokenizer)
        model = spec["model"]
        suffix = model["end_of_word_suffix"] or ""
        numbers = {symbol: i for i, symbol in enumerate(byte_symbols())}
        self.inner = [numbers[symbol] for symbol in byte_symbols()]
        self.last = [numbers.setdefault(symbol + suffix, len(numbers)) for symbol in byte_symbols()]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = numbers[left] << 32 | numbers[right]
            self.merges[pair] = rank, numbers.setdefault(left + right, len(numbers))
        self.split = regex.compile(next(
            step["pattern"]["Regex"] for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split"))
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]) or "(?!)")

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        text = word.decode()
        plain = self.special.split(text)
        self[word] = count = len(plain) - 1 + sum(
            self.merged(piece.encode()) for part in plain for piece in self.split.findall(_normalised(part)))
        return count

    def merged(self, piece: bytes) -> int:
        merges = self.merges
        symbols = [self.inner[byte] for byte in piece]
        symbols[-1] = self.last[piece[-1]]
        size = count = len(symbols)
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = []
        for i in range(size - 1):
            if found := merges.get(symbols[i] << 32 | symbols[i + 1]):
                heap.append(found[0] << 32 | i)
        heapify(heap)
        while heap:
            top = heappop(heap)
            left = top & _AT
            right = after[left]
            if symbols[left] < 0 or right == size:
                continue
            found = merges.get(symbols[left] << 32 | symbols[right])
            if not found or found[0] != top >> 32:
                continue
            symbols[left], symbols[right] = found[1], -1
            count -= 1
            after[left] = following = after[right]
            if following < size:
                before[following] = left
                if found := merges.get(symbols[left] << 32 | symbols[following]):
                    heappush(heap, found[0] << 32 | left)
            if (previous := before[left]) >= 0 and (found := merges.get(symbols[previous] << 32 | symbols[left])):
                heappush(heap, found[0] << 32 | previous)
        return count


def _normalised(text: str) -> str:
    if text.isascii():
        return text.lower()
    # each character is lowered by itself: a sigma at a word's end is no special case
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


@functools.lru_cache(maxsize=2)
def _word_counts(tokenizer: bytes) -> WordCounts:
    return WordCounts(tokenizer)


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names; it is read here
    and sent to the workers.  No tokens are added at the ends; special strings inside a text count as one
    token.  Null counts as empty.  Identifiers are passed on, null and repeated ones too.  Other columns are ignored.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), "rb") as file:
        tokenizer = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _word_counts(tokenizer).__getitem__
        for batch in batches:
            totals = [sum(map(count, text.as_py().split())) if text.is_valid else 0 for text in batch.column(2)]
            yield pa.record_batch([*batch.columns[:2], pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return text_rows(docs, id_column, text_column).select(
        "doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.encode("text", "UTF-8").alias("text")).mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
