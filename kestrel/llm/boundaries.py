"""A compact set of positions that finds its k-th member without a walk over the ones before.

Positions are grouped by their high 16 bits.  Each group lies in the smallest of three containers: a sorted array
of the low bits, a bitmap, or runs of consecutive positions.  Cumulative cardinalities
say which container holds the k-th position; that container selects it.
"""

from __future__ import annotations

import numpy as np

SPAN_BITS = 16
SPAN = 1 << SPAN_BITS


class ArrayContainer:
    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.low[k])


class BitmapContainer:
    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[low] = 1
        self.words = np.packbits(bits).reshape(-1, 8)
        self.upto = np.cumsum(bits.reshape(-1, 64).sum(axis=1, dtype=np.int64))

    def select(self, k: int) -> int:
        word = int(np.searchsorted(self.upto, k, "right"))
        before = int(self.upto[word - 1]) if word else 0
        return 64 * word + int(np.flatnonzero(np.unpackbits(self.words[word]))[k - before])


class RunContainer:
    def __init__(self, low: np.ndarray):
        first = np.flatnonzero(np.diff(low, prepend=-2) != 1)
        self.starts = low[first].astype(np.uint16)
        self.before = first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted positions below 65,536: 2 bytes a position, 4 a run or 8 KiB of bits."""
    runs = 1 + int((np.diff(low) != 1).sum())
    sizes = {ArrayContainer: 2 * len(low), RunContainer: 4 * runs, BitmapContainer: SPAN // 8}
    return min(sizes, key=sizes.get)(low)


class BoundarySet:
    """A set of non-negative positions, built from sorted distinct ones."""

    def __init__(self, positions: np.ndarray):
        high = positions >> SPAN_BITS
        cuts = np.flatnonzero(np.diff(high)) + 1
        self.high = high[np.concatenate([[0], cuts])] if len(positions) else high
        self.containers = [container(part & (SPAN - 1)) for part in np.split(positions, cuts) if len(part)]
        self.upto = np.append(cuts, len(positions))

    def __len__(self) -> int:
        return int(self.upto[-1])

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        if not 0 <= k < len(self):
            raise IndexError(k)
        at = int(np.searchsorted(self.upto, k, "right"))
        before = int(self.upto[at - 1]) if at else 0
        return (int(self.high[at]) << SPAN_BITS) + self.containers[at].select(k - before)
