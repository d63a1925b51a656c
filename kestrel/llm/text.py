"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Columns are worked on in slices of a few megabytes, so the memory of a
task follows the slice and the longest single text, not the Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 21

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240501).integers(0, 1 << 64, 256, dtype=np.uint64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


@dataclass
class TextSlice:
    """Consecutive texts as one byte array: text i is ``data[offsets[i]:offsets[i + 1]]``."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()


@dataclass
class Words:
    """Byte spans of all words of a slice; the words of text i are ``first[i]:first[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def whole(self, size: int) -> np.ndarray:
        """For each word, whether ``size`` words from it on lie in its own text."""
        last = np.repeat(self.first[1:], np.diff(self.first))
        return np.arange(len(self.starts)) + size <= last


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of about ``limit`` bytes; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        yield TextSlice(low, data[offsets[low]:offsets[high]], offsets[low:high + 1] - offsets[low])
        low = high


def split_words(part: TextSlice) -> Words:
    inside = ~_SPACE[part.data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = part.offsets[:-1] < part.offsets[1:]
    starts[part.offsets[:-1][filled]] = inside[part.offsets[:-1][filled]]
    ends[part.offsets[1:][filled] - 1] = inside[part.offsets[1:][filled] - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return Words(starts, ends, np.searchsorted(starts, part.offsets))


def _power_table(base: int, size: int) -> np.ndarray:
    if len(_powers[base]) < size:
        steps = np.full(max(size, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.multiply.accumulate(steps)
    return _powers[base][:size]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(29))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every byte span, from differences of one running polynomial sum."""
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _power_table(_BASE, len(data)), out=total[1:])
    spans = (total[ends] - total[starts]) * _power_table(_INVERSE, len(data) + 1)[starts]
    return mix(spans + (ends - starts).astype(np.uint64) * np.uint64(_INVERSE))


#: A random number for every byte value at each of the first 64 places of a word.
_PLACED = np.random.default_rng(20250117).integers(0, 1 << 64, 64 * 256, dtype=np.uint64)


def hash_words(data: np.ndarray, words: Words) -> np.ndarray:
    """A 64-bit hash of every word: the sum of a random number for each byte at its place.

    Unlike ``hash_spans``, no regular pattern cancels out, so this one may stand for the words themselves.
    """
    size = len(data)
    starts = np.concatenate([[0], words.starts])
    place = np.arange(size) - np.repeat(starts, np.diff(np.append(starts, size)))
    value = _PLACED[(place & 63) * 256 + data]
    far = np.flatnonzero(place > 63)
    value[far] *= mix(mix((place[far] >> 6).astype(np.uint64) * np.uint64(_BASE))) | np.uint64(1)
    total = np.zeros(size + 1, np.uint64)
    np.cumsum(value, out=total[1:])
    return mix(mix(total[words.ends] - total[words.starts] + (words.ends - words.starts).astype(np.uint64) * np.uint64(_INVERSE)))


def hash_runs(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive values, at the run's start.

    Runs that reach over the end are meaningless; callers mask them.
    """
    def ahead(x: np.ndarray, by: int) -> np.ndarray:
        return np.concatenate([x[by:], np.zeros(min(by, len(x)), np.uint64)])

    run, width, block, reach = None, 0, values, 1
    while width < size:
        if size & reach:
            tail = ahead(block, width)
            run = tail if run is None else mix(run * np.uint64(_BASE) + tail)
            width += reach
        if width < size:
            block = mix(block * np.uint64(_INVERSE) + ahead(block, reach))
            reach *= 2
    return run
