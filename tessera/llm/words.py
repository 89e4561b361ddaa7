"""Words and word shingles of many texts at once, as numpy arrays over Arrow buffers.

A word is a run of bytes other than space and the ASCII controls 0x09-0x0D. Words are hashed to
64 bits with a polynomial over their bytes (A-Z lower-cased), shingles with a second polynomial over
word hashes; both are mixed, so equal hashes stand for equal words up to a chance of about 2**-64.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SHINGLE_BASE = 0xC2B2AE3D27D4EB4F
_powers = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grown on demand and kept per process."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, 1 << 16), base, np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 1 << 22:
            _powers[base] = known
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class Texts:
    """Consecutive texts as one byte array: text i is data[offsets[i]:offsets[i + 1]]."""
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    """A view of an Arrow string column; null counts as empty."""
    column = column.fill_null("") if column.null_count else column
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
              most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most_bytes`` of text (one row at least), so that arrays
    made from them stay small."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = texts_of(batch.column(column)).offsets
        at = 0
        while at < batch.num_rows:
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + most_bytes, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


@dataclass
class Words:
    start: np.ndarray
    """Byte at which each word starts."""
    end: np.ndarray
    per_text: np.ndarray
    """Number of words of each text."""


def words_of(texts: Texts) -> Words:
    data, offsets = texts.data, texts.offsets
    solid = ~_SPACE[data]
    opens = solid.copy()
    opens[1:] &= ~solid[:-1]
    closes = solid.copy()
    closes[:-1] &= ~solid[1:]
    first = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[first] = solid[first]
    last = first[1:] - 1
    closes[last] = solid[last]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.diff(np.searchsorted(start, offsets)))


def hash_words(texts: Texts, words: Words) -> np.ndarray:
    n = len(texts.data)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER[texts.data].astype(np.uint64) + np.uint64(1)) * _power(_BASE, n), out=sums[1:])
    return mix((sums[words.end] - sums[words.start]) * _power(_INVERSE, n + 1)[words.start])


def shingle_sets(column: pa.Array, size: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``size``-word shingles. A text with fewer words has
    its whole sequence as its only shingle; a text without words has none."""
    texts = texts_of(column)
    words = words_of(texts)
    hashes = hash_words(texts, words)
    n = len(hashes)
    rolled = np.zeros(max(n - size + 1, 0), np.uint64)
    for j, factor in enumerate(_power(_SHINGLE_BASE, size)):
        rolled += hashes[j:n - size + 1 + j] * factor if len(rolled) else rolled
    rolled = mix(rolled)
    sets, at = [], 0
    for count in words.per_text.tolist():
        if count >= size:
            found = np.sort(rolled[at:at + count - size + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif count:
            whole = (hashes[at:at + count] * _power(_SHINGLE_BASE, count)).sum(dtype=np.uint64)
            sets.append(mix(np.array([whole + np.uint64(count)], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
        at += count
    return sets
