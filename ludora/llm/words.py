"""Word spans and 64-bit hashes of whole Arrow text columns, computed on their bytes with numpy.

Texts are handled in blocks of about a megabyte, so memory does not depend on
the size of a batch. All hashes are polynomial (Rabin-Karp) prefix sums modulo
2**64 over random byte values: the hash of any byte span or of any run of words
costs one subtraction, and equal spans have equal hashes wherever they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 1 << 20
ARROW_BATCH = "4m"
_SEGMENT = 1 << 17
WHITE_SPACE = bytes([9, 10, 11, 12, 13, 32])
NEWLINE = b"\n"

_BASE = 0x9E6C63D0876A9A3F
_GRAM_BASE = 0xC13FA9A902A6328F
_BYTE_VALUES = np.random.default_rng(20_011).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection), so that any part of a hash is usable."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


@cache
def _powers(base: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    out = []
    for b in (base, pow(base, -1, 1 << 64)):
        p = np.full(length, b, dtype=np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def _span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hash of ``values[start:end]`` for sorted, possibly overlapping spans."""
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        low = int(starts[i])
        j = max(i + 1, int(np.searchsorted(ends, low + _SEGMENT, side="right")))
        high = int(ends[i:j].max())
        size = 1 << max(16, (high - low + 1).bit_length())
        up, down = _powers(base, size)
        sums = np.zeros(high - low + 1, dtype=np.uint64)
        np.cumsum(values[low:high] * up[: high - low], out=sums[1:])
        a, b = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[b] - sums[a]) * down[a]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


@dataclass
class Block:
    """Texts ``first`` to ``last`` (exclusive) of a column as one run of UTF-8 bytes."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return self.last - self.first

    def lower(self) -> Block:
        """The block with A-Z in lower case; all other characters stay."""
        return Block(self.first, self.last, _LOWER[self.data], self.offsets)

    def spans(self, separators: bytes = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and row (from 0 in this block) of every maximal run of other bytes."""
        separator = np.zeros(256, dtype=bool)
        separator[list(separators)] = True
        inside = ~separator[self.data]
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.offsets] = True
        begins = inside.copy()
        begins[1:] &= ~inside[:-1] | edge[1:-1]
        stops = inside.copy()
        stops[:-1] &= ~inside[1:] | edge[1:-1]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        return starts, ends, np.searchsorted(self.offsets, starts, side="right") - 1

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hash of each byte span."""
        return _span_hashes(_BYTE_VALUES[self.data], starts, ends, _BASE)

    def texts(self, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        raw = self.data.tobytes()
        return [raw[a:b].decode("utf-8") for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]

    def totals(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a value for each byte, by text."""
        sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES, most: int | None = None) -> Iterator[Block]:
    """Consecutive blocks of whole texts, of about ``limit`` bytes and at most ``most`` texts; a null text is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + n + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, dtype=np.uint8) if raw else np.empty(0, dtype=np.uint8)
    first = 0
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1)
        last = min(last, n if most is None else first + most, n)
        yield Block(first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


def bound_arrow_batches(spark: SparkSession) -> None:
    """From now on, the session's jobs exchange batches of at most ``ARROW_BATCH`` with Python, which bounds memory on both sides.

    Python workers are used again by later jobs and keep what a large batch once took.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", ARROW_BATCH)


def gram_hashes(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` consecutive words within one text."""
    if len(hashes) < size:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.uint64)
    first = np.flatnonzero(rows[: len(rows) - size + 1] == rows[size - 1 :])
    return first, _span_hashes(hashes, first, first + size, _GRAM_BASE)


def per_row(rows: np.ndarray, count: int) -> np.ndarray:
    """Number of entries of each row."""
    return np.bincount(rows, minlength=count).astype(np.int64)


def covered(first: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``length`` words lie in a run of ``size`` words that begins at one of the distinct ``first``."""
    steps = np.zeros(length + 1, dtype=np.int32)
    steps[first] += 1
    steps[first + size] -= 1
    return np.cumsum(steps[:-1]) > 0


def to_planes(values: np.ndarray) -> bytes:
    """Integers as bytes, all lowest bytes first: equal high bytes lie together and compress well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def from_planes(data: bytes, dtype: type) -> np.ndarray:
    """The integers that ``to_planes`` wrote."""
    size = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(dtype).ravel()
