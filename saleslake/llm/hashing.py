"""Prefix polynomial hashes over many texts at once.

A batch of texts is laid end to end in one byte array. The hash of any substring is then a
difference of two prefix sums, so a whole batch is fingerprinted with a few array operations.
Arithmetic is modulo 2**64, where a chance collision of two short strings has a probability far below
one in a billion. Long strings can be built that agree in every such hash, so long words and pieces
of text are hashed with BLAKE2 instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa

BASE = np.uint64(0x9E3779B97F4A7C15)
#: Text bytes that are hashed at once; one longer document is a piece of its own.
PIECE_BYTES = 500_000


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * BASE)


_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(size: int) -> list[np.ndarray]:
    """The first powers of the base and of its inverse, `size` of them at least; kept for the next call."""
    if len(_powers[0]) < size:
        length = 1 << int(size).bit_length()
        for i, base in enumerate((int(BASE), pow(int(BASE), -1, 1 << 64))):
            _powers[i] = np.full(length, base, np.uint64)
            _powers[i][0] = 1
            np.multiply.accumulate(_powers[i], out=_powers[i])
    return _powers


class PrefixHash:
    """Hashes of any substring of `data` in constant time."""

    def __init__(self, values: np.ndarray):
        n = len(values)
        self.size = n
        power, self.inverse = powers(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * power[:n], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Mixed hash of each [start, end); equal contents give equal hashes wherever they stand."""
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])

    def sliding(self, length: int) -> np.ndarray:
        """Mixed hash of every window of `length` items."""
        n = self.size - length + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        return mix((self.sums[length:] - self.sums[:n]) * self.inverse[:n])


#: Bytes up to which single strings keep their polynomial hash.
SHORT_BYTES = 500


def string_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each string [start, end) of `data` that is safe at any length."""
    out = PrefixHash(BYTE_VALUES[data]).of(starts, ends)
    for i in np.flatnonzero(ends - starts > SHORT_BYTES).tolist():
        out[i] = int.from_bytes(blake2b(data[starts[i]: ends[i]], digest_size=8).digest(), "little")
    return out


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` neighbours, from running minima inside blocks of that width."""
    n = len(x) - width + 1
    if n <= 0:
        return x[:0]
    blocks = -(-len(x) // width)
    padded = np.full(blocks * width, np.iinfo(x.dtype).max, x.dtype)
    padded[: len(x)] = x
    rows = padded.reshape(blocks, width)
    forward = np.minimum.accumulate(rows, axis=1).ravel()
    backward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(backward[:n], forward[width - 1: width - 1 + n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column laid end to end, and the n + 1 bounds of its texts (null: empty)."""
    column = column.fill_null("") if column.null_count else column
    wide = pa.types.is_large_string(column.type)
    bounds = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset: column.offset + len(column) + 1]
    if not len(column) or column.buffers()[2] is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0]: bounds[-1]]
    return data, bounds.astype(np.int64) - int(bounds[0])


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into runs of rows of about `size` text bytes: (rows, bytes, bounds)."""
    for batch in batches:
        data, bounds = text_bytes(batch.column(column))
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, "right")) - 1)
            to = min(to, batch.num_rows)
            yield batch.slice(at, to - at), data[bounds[at]: bounds[to]], bounds[at: to + 1] - bounds[at]
            at = to
