"""Vectorised word scanning over Arrow string columns.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return, with A-Z lower-cased.  Each word gets a 64-bit hash
that depends on its bytes alone, so equal words have equal hashes in every
document, task and run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 17   # text bytes handled by one round of array operations, so that they stay in a core's cache
KEPT_POWERS = 1 << 18     # powers that a worker keeps for its next texts; longer texts compute their own

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTES = np.arange(256)
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@lru_cache(maxsize=2)
def _kept_powers(base: int) -> np.ndarray:
    return _powers(base, KEPT_POWERS)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    return _kept_powers(base)[:n] if n <= KEPT_POWERS else _powers(base, n)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running polynomial sums; see ``span_hashes``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(_BASE, len(data)), out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte spans [start, end), equal for equal bytes."""
    return mix((sums[end] - sums[start]) * powers(_BASE_INVERSE, len(sums))[start])


@dataclass
class Texts:
    """Texts laid end to end: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def texts_of(column: pa.Array) -> Texts:
    """The UTF-8 bytes of a string column without copying; null is empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return Texts(np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64))
    kind = np.int64 if wide else np.int32
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return Texts(np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0])


def slices(batches, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``limit`` text bytes, or one row."""
    for batch in batches:
        bounds = texts_of(batch.column(column)).bounds
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
            end = min(max(end, start + 1), batch.num_rows)
            yield batch.slice(start, end - start)
            start = end


@dataclass
class Words:
    """Words of several texts, in order; those of text ``i`` are ``first[i]:first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def words_of(texts: Texts) -> Words:
    data, bounds = texts.data, texts.bounds
    inside = ~IS_SPACE[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | breaks[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | breaks[1:])) + 1
    hashes = span_hashes(prefix_hashes(LOWER[data]), start, end) if len(start) else np.zeros(0, np.uint64)
    return Words(np.searchsorted(start, bounds), start, end, hashes)


def grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` successive words, at each position where they fit."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(size):
        total = total * np.uint64(_BASE) + hashes[i:i + n]
    return mix(total)


def shingle_sets(texts: Texts, size: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct ``size``-word shingles of each text, as hashes.  A
    text with fewer words has one shingle, its whole word sequence; a text
    without words has none."""
    words = words_of(texts)
    for a, b in zip(words.first[:-1], words.first[1:]):
        own = words.hash[a:b]
        yield np.unique(grams(own, min(size, len(own)))) if len(own) else own
