"""Vectorised word splitting and rolling hashes over Arrow string columns.

Spark hands Python tasks whole Arrow batches; the text of a batch is one byte
buffer.  The functions here find the words of all its rows at once and give
every word, and every run of k words, a 64-bit Rabin-Karp hash: a prefix sum
of ``value * base**position`` modulo 2**64, from which the hash of any run is
one subtraction and one multiplication by an inverse power.  Equal texts have
equal hashes in every process, so hashes can be joined across the cluster.

Words are maximal runs of bytes other than the space and the ASCII controls
tab to carriage return, which is the same for UTF-8 bytes as for characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 256 << 10
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F

_is_space = np.zeros(256, bool)
_is_space[[9, 10, 11, 12, 13, 32]] = True
_values = np.random.Generator(np.random.PCG64(20261001)).integers(1, 1 << 63, 256, np.uint64)
_folded = _values.copy()
_folded[65:91] = _folded[97:123]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base**0 .. base**(n-1)`` modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        size = max(n, BLOCK_BYTES + 1)
        powers = np.full(size, base, np.uint64)
        powers[0] = 1
        have = np.cumprod(powers, dtype=np.uint64)
        if n > BLOCK_BYTES * 16:  # a single huge text: not worth keeping
            return have
        _powers[base] = have
    return have[:n]


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[starts[i]:ends[i]]`` for every i."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((sums[ends] - sums[starts]) * _power(inverse, len(values) + 1)[starts])


@dataclass
class Block:
    """Consecutive rows of a batch with the words of their texts."""

    first: int               # row of the batch that the block begins with
    data: np.ndarray         # bytes of all its texts
    offsets: np.ndarray      # where each text begins in data, and the end
    starts: np.ndarray       # first byte of each word
    ends: np.ndarray         # byte after each word
    hashes: np.ndarray       # 64-bit hash of each word
    word_offsets: np.ndarray  # where each text's words begin, and the end

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.rows), self.counts)

    def windows(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """(first word, hash) of every run of k words that lies in one text."""
        left = np.repeat(self.word_offsets[1:], self.counts) - np.arange(len(self.hashes))
        at = np.flatnonzero(left >= k)
        return at, run_hashes(self.hashes, at, at + k, WORD_BASE)


def blocks(column: pa.Array, fold_case: bool = False, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """The rows of a string column, a bounded number of bytes at a time.

    Null texts are empty.  A text longer than ``block_bytes`` is a block alone.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset: column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1)
        last = min(last, len(column))
        yield _block(first, data[bounds[first]: bounds[last]], bounds[first: last + 1] - bounds[first], fold_case)
        first = last


def _block(first: int, data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> Block:
    inside = ~_is_space[data]
    begins = np.zeros(len(data) + 1, bool)
    begins[offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | begins[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:-1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = run_hashes((_folded if fold_case else _values)[data], starts, ends, BYTE_BASE)
    return Block(first, data, offsets, starts, ends, hashes, np.searchsorted(starts, offsets))


def distinct_shingles(block: Block, k: int) -> list[np.ndarray]:
    """For each row the sorted hashes of its distinct k-word shingles.

    A text with fewer than k words has one shingle, its whole word sequence;
    a text without words has none.
    """
    at, hashes = block.windows(k)
    bounds = np.searchsorted(at, block.word_offsets)
    sets = []
    for row, n in enumerate(block.counts):
        if n >= k:
            own = np.sort(hashes[bounds[row]: bounds[row + 1]])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif n:
            first = block.word_offsets[row: row + 1]
            sets.append(run_hashes(block.hashes, first, first + n, WORD_BASE))
        else:
            sets.append(np.zeros(0, np.uint64))
    return sets
