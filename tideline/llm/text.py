"""Texts as byte arrays: word spans, hashes of spans and of word sequences.

An Arrow text column already is one buffer of UTF-8 bytes, so words are found
and hashed with whole-array numpy operations instead of string objects. Every
word rule used here separates words by ASCII bytes only, which makes byte
positions safe: no separator occurs inside a multi-byte character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20


def byte_table(*ranges: tuple[int, int]) -> np.ndarray:
    """A 256-entry table that is true for the bytes in the inclusive ranges."""
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


WHITE_SPACE = byte_table((0x20, 0x20), (0x09, 0x0D))
NOT_ALPHANUMERIC = byte_table((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_CODES = np.random.default_rng(20250301).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """``base ** i mod 2**64`` for i up to n at least; grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        steps = np.full(1 << max(int(n + 1).bit_length(), 21), base, np.uint64)
        steps[0] = 1
        table = _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a hash."""
    values = values ^ (values >> np.uint64(31))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class SpanHasher:
    """Prefix polynomial hashes: the hash of any span of bytes, or of hashes, in constant time."""

    def __init__(self, data: np.ndarray):
        codes = _CODES[data] if data.dtype == np.uint8 else data
        self.prefix = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(codes * _power_table(_BASE, len(data))[:len(data)], out=self.prefix[1:])
        self.inverse = _power_table(pow(_BASE, -1, 2**64), len(data))

    def __call__(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return (self.prefix[stop] - self.prefix[start]) * self.inverse[start]


class Words(NamedTuple):
    """Words of several texts: byte spans, and each text's first word."""

    start: np.ndarray
    stop: np.ndarray
    first: np.ndarray


class Texts(NamedTuple):
    """Concatenated UTF-8 bytes and the offsets of each text in them."""

    data: np.ndarray
    offsets: np.ndarray

    def words(self, separators: np.ndarray) -> Words:
        inside = ~separators[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        padded = np.concatenate(([False], inside, [False]))
        changes = padded[1:] != padded[:-1]
        start = np.flatnonzero(inside & (changes | edge)[:-1])
        stop = np.flatnonzero(padded[:-1] & (changes | edge))
        return Words(start, stop, np.searchsorted(start, self.offsets))

    def lower(self) -> Texts:
        """With the letters A-Z in lower case."""
        return Texts(LOWER[self.data], self.offsets)


def texts_of(column: pa.Array) -> Texts:
    """The bytes of a text column; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    ends = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data else np.zeros(0, np.uint8)
    return Texts(data, ends - ends[0])


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                block_bytes: int = BLOCK_BYTES, max_rows: int = 1 << 16) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut batches into runs of rows with about ``block_bytes`` of text each,
    which bounds the arrays made for them; one longer text stands alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        row = 0
        while row < batch.num_rows:
            done = ends[row - 1] if row else 0
            stop = max(row + 1, int(np.searchsorted(ends, done + block_bytes, side="right")))
            stop = min(stop, row + max_rows)
            part = batch.slice(row, stop - row)
            yield part, texts_of(part[column])
            row = stop


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hashes of every ``length`` consecutive entries."""
    n = max(len(hashes) - length + 1, 0)
    total = np.zeros(n, np.uint64)
    for i in range(length):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    keep = np.ones(len(values), bool)
    keep[1:] = values[1:] != values[:-1]
    return values[keep]


def least_in_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each ``width`` consecutive hashes stands, the first among equals.

    The place is packed below the hash's leading bits; running minima of
    blocks, from both sides, then give the minimum of every window.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    place = np.uint64((1 << len(hashes).bit_length()) - 1)
    padded = np.full(-(-len(hashes) // width) * width, 2**64 - 1, np.uint64)
    padded[:len(hashes)] = hashes & ~place | np.arange(len(hashes), dtype=np.uint64)
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:n], ahead[width - 1:width - 1 + n]) & place).astype(np.int64)
