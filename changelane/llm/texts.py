"""Whole texts as flat byte arrays, so that tasks work on Arrow batches without a Python object per word.

Words are runs of bytes other than ASCII white space. Their hashes are polynomial sums over 64 bits,
so any run of words has a hash that follows from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task works on at a time; a longer document is taken alone.
SLICE_BYTES = 1 << 21
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_BASE = 0x9E3779B97F4A7C15
WORD_BASE = 0xC2B2AE3D27D4EB4F
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)


def slices(batch: pa.RecordBatch, column: str = "text", max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts have ``max_bytes`` bytes together, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
        yield batch.slice(at, to - at)
        at = to


def flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all rows and the row offsets in them; a null is an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the place of each row's first word (one more entry than rows)."""
    inside = ~SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edge = offsets[1:-1]
    edge = edge[(edge > 0) & (edge < len(data))]
    starts[edge] = inside[edge]
    ends[edge - 1] = inside[edge - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    return starts, ends, np.searchsorted(starts, offsets)


@lru_cache(maxsize=4)
def _powers(base: int, n: int) -> np.ndarray:
    factors = np.full(n + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of an odd base and of its inverse modulo 2**64; tables grow in doublings."""
    size = 1 << max(16, int(n).bit_length())
    return _powers(base, size), _powers(pow(base, -1, 1 << 64), size)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    up, down = powers(BYTE_BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_VALUES[data] * up[: len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts])


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash of each ``n`` consecutive words, by the place of the first; rows are not told apart."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    up, down = powers(WORD_BASE, len(hashes))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)], dtype=np.uint64)])
    return mix((sums[n:] - sums[:-n]) * down[: len(hashes) - n + 1])


def sliding_min(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of each ``n`` consecutive values, in log2(n) passes."""
    if len(values) < n:
        return values[:0]
    width, low = 1, values
    while 2 * width <= n:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return low if width == n else np.minimum(low[: len(values) - n + 1], low[n - width :])
