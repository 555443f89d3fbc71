"""Words and shingles of many texts at once, as NumPy arrays over their UTF-8 bytes.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. These are single bytes in UTF-8 that no other character contains, so words can
be found on the bytes without decoding.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_RNG = np.random.default_rng(20240607)
_BYTE = _RNG.integers(0, 2**64, 256, dtype=np.uint64)
_PLACE = _RNG.integers(0, 2**64, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about `most` bytes of text, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0)).astype(np.int64)
        group = (np.cumsum(sizes) - sizes) // most
        cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and the offsets at which texts begin and end. Null: empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8)[at[0]:at[-1]] if data is not None else np.empty(0, np.uint8)
    return raw, at - at[0]


def word_bounds(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and for each text the index of its first word (one more
    entry than texts, so the last closes the last text)."""
    inside = np.zeros(len(raw) + 1, dtype=bool)
    np.logical_not(_SPACE[raw], out=inside[:-1])
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = at[1:-1]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    last = inside[:-1] & ~inside[1:]
    inner = edges[edges > 0] - 1
    last[inner] = inside[inner]
    ends = np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, at)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE, dtype=np.uint64), np.full(size, _BASE_INVERSE, dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: a polynomial in its bytes, read off one running sum."""
    up, down = _powers(1 << max(16, len(raw).bit_length()))
    total = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * up[:len(raw)], out=total[1:])
    return mixed((total[ends] - total[starts]) * down[starts])


def shingle_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """64-bit hashes of all texts' shingles, each text's first shingle (with a closing entry), the
    word hashes, and each text's first word. A text of one to four words is a single shingle."""
    raw, at = text_bytes(column)
    starts, ends, first = word_bounds(raw, at)
    words = word_hashes(raw, starts, ends)
    n_words = np.diff(first)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    begin = np.concatenate([[0], np.cumsum(n)])
    head = np.arange(begin[-1]) + np.repeat(first[:-1] - begin[:-1], n)
    stop = np.repeat(first[1:], n)
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, dtype=np.uint64)])
    total = np.zeros(begin[-1], dtype=np.uint64)
    for j in range(SHINGLE_WORDS):
        total += np.where(head + j < stop, padded[head + j], np.uint64(0)) * _PLACE[j]
    return mixed(total), begin, words, first
