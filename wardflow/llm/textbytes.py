"""Vectorized hashing of many texts at once, for use inside Arrow-batched tasks.

Texts of one Arrow batch lie behind one another in a single byte buffer. A polynomial
prefix sum over that buffer gives the 64-bit hash of any byte range in constant time,
independent of where the range lies, so words, shingles and fixed-length windows of
thousands of texts are hashed with a few array operations and no loop over characters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
BASE = U64(0x9E3779B97F4A7C55)
SLICE_BYTES = 1 << 20


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> U64(32))
    h = h * U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    h *= U64(0xD6E8FEB86659FD93)
    h ^= h >> U64(32)
    return h


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20240531).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)
    if fold_case:
        values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    return values


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, for positions below ``n``."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, base in (("up", BASE), ("down", U64(pow(int(BASE), -1, 2**64)))):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


@dataclass
class Texts:
    """Some consecutive texts: their bytes, and where each begins (one more offset at the end)."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def count(self) -> int:
        return len(self.offsets) - 1

    def prefix(self, fold_case: bool = False) -> np.ndarray:
        up, _ = _powers(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(fold_case)[self.data] * up[: len(self.data)], out=sums[1:])
        return sums


def range_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each byte range; equal ranges of equal length have equal hashes."""
    _, down = _powers(len(prefix))
    return mix((prefix[ends] - prefix[starts]) * down[starts])


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of an Arrow string column in runs of about ``max_bytes``; null counts as empty.

    One text is never split, so memory is bounded by the longest text or ``max_bytes``.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    n = len(column)
    if not n:
        return
    _, raw_offsets, raw = column.buffers()
    offsets = np.frombuffer(raw_offsets, dtype=np.int64, count=column.offset + n + 1)[column.offset :]
    data = np.frombuffer(raw, dtype=np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < n:
        end = int(np.searchsorted(offsets, offsets[at] + max_bytes, side="right")) - 1
        end = min(n, max(end, at + 1))
        yield Texts(at, data[offsets[at] : offsets[end]], offsets[at : end + 1] - offsets[at])
        at = end


def word_ranges(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """First byte and end of every word, a run of bytes other than space and the controls 9 to 13."""
    data, offsets = texts.data, texts.offsets
    if not len(data):
        return np.zeros((2, 0), np.int64)
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = solid[firsts]
    lasts = offsets[1:][offsets[:-1] < offsets[1:]] - 1
    ends[lasts] = solid[lasts]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, A-Z folded, and where each text's words begin (one more offset at the end)."""
    starts, stops = word_ranges(texts)
    return range_hashes(texts.prefix(fold_case=True), starts, stops), np.searchsorted(starts, texts.offsets)


def shingles(word_hashes: np.ndarray, word_offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text number of every run of ``size`` words; a shorter text has all its words as one."""
    counts = np.diff(word_offsets)
    n = len(word_hashes)
    keep = np.repeat(word_offsets[1:], counts) - np.arange(n) >= size
    total = np.zeros(n, dtype=np.uint64)
    for k in range(min(size, n)):
        total[: n - k] += word_hashes[k:] * U64(pow(0xA0761D6478BD642F, k + 1, 2**64))
    text = np.repeat(np.arange(len(counts)), counts)
    found, owner = mix(total[keep]), text[keep]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        own = (counts < size)[text]
        place = (np.arange(n) - word_offsets[text])[own]
        factors = np.array([pow(0xE7037ED1A0B428DB, k + 1, 2**64) for k in range(size)], dtype=np.uint64)
        starts = np.cumsum(counts[short]) - counts[short]
        whole = np.add.reduceat(word_hashes[own] * factors[place], starts)
        found, owner = np.append(found, mix(whole)), np.append(owner, short)
    return found, owner


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each text in ascending order, and where each text's begin."""
    found, owner = shingles(*words(texts), size)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    fresh = np.ones(len(found), dtype=bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    found, owner = found[fresh], owner[fresh]
    return found, np.searchsorted(owner, np.arange(texts.count + 1))
