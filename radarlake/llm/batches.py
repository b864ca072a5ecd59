"""Text columns as byte arrays inside Python tasks, and rolling hashes over them.

Tasks receive Arrow batches. A batch is worked through in pieces of a few megabytes of text, so a
task's memory follows the piece (or the longest single text), not the batch or the partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20


def text_pieces(column: pa.Array, limit: int = PIECE_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, data, starts) for consecutive rows of a string column, null as empty.

    data holds the UTF-8 bytes of these rows one after the other; row i has data[starts[i]:starts[i + 1]].
    A piece has at most `limit` bytes, or one row."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, values = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + limit, "right")) - 1)
        yield slice(first, last), data[starts[first]:starts[last]], starts[first:last + 1] - starts[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RollingHash:
    """Polynomial hashes of substrings, modulo 2^64: one pass over the bytes, then O(1) each."""

    base = 0x9E3779B97F4A7C15

    def __init__(self):
        self.letters = mixed(np.arange(1, 257, dtype=np.uint64))
        self.powers = self.inverses = np.ones(1, np.uint64)

    def sums(self, data: np.ndarray) -> np.ndarray:
        n = len(data) + 1
        if len(self.powers) < n:
            self.powers = np.cumprod(np.r_[1, np.full(n - 1, self.base)].astype(np.uint64))
            inverse = pow(self.base, -1, 1 << 64)
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(n - 1, inverse, np.uint64)])
        sums = np.zeros(n, np.uint64)
        np.cumsum(self.letters[data] * self.powers[:n - 1], out=sums[1:])
        return sums

    def of(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of data[start:end] for each pair; equal bytes of equal length hash equally."""
        return mixed((sums[end] - sums[start]) * self.inverses[start])

    def windows(self, sums: np.ndarray, width: int) -> np.ndarray:
        """Hash of every substring of this width."""
        n = max(len(sums) - width, 0)
        return mixed((sums[width:] - sums[:n]) * self.inverses[:n]) if n else np.zeros(0, np.uint64)


def runs(kinds: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every maximal run of equal non-zero kinds that stays within one row."""
    if not len(kinds):
        return (np.zeros(0, np.int64),) * 3
    edge = np.r_[True, kinds[1:] != kinds[:-1]]
    edge[starts[:-1][starts[:-1] < len(kinds)]] = True
    start = np.flatnonzero(edge)
    end = np.r_[start[1:], len(kinds)]
    full = kinds[start] != 0
    start, end = start[full], end[full]
    return start, end, np.searchsorted(starts, start, "right") - 1


def word_runs(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of every word: a run without ASCII white space."""
    return runs(((data != 32) & ((data < 9) | (data > 13))).view(np.uint8), starts)
