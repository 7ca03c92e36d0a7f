"""Words of whole Arrow batches and their hashes, without a loop over texts.

A word is a longest run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return. Hashes are polynomials modulo 2**64 over random
byte values, taken as differences of one running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD1342543DE82EF95
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_powers: dict[int, np.ndarray] = {}


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each part, one row at least."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = offsets_of(text_array(batch, column))[1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_array(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The column with 64-bit offsets; a null text takes no bytes."""
    return batch.column(batch.schema.get_field_index(column)).cast(pa.large_string())


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte offset of each text from the first one's start, and the end of the last."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return ends - ends[0]


def bytes_of(texts: pa.Array) -> np.ndarray:
    """The UTF-8 bytes of all texts, one after another."""
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if ends[0] == ends[-1]:
        return np.zeros(0, np.uint8)
    return np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]


def _power(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        have[0] = 1
        have = np.cumprod(have, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a hash over the whole word; one to one."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(32))


def spans_hash(values: np.ndarray, base: int, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of values[start:stop] for each span; equal runs have equal hashes anywhere."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=total[1:])
    inverse = pow(base, -1, 1 << 64)
    return mix((total[stops] - total[starts]) * _power(inverse, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of several texts: hash, number of the text, first byte and end of each."""

    hashes: np.ndarray
    text: np.ndarray
    start: np.ndarray
    stop: np.ndarray
    bounds: np.ndarray
    """First word of each text, and the number of words."""

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of each run of ``length`` words within one text."""
        first = np.arange(max(0, len(self.text) - length + 1))
        first = first[self.text[first] == self.text[first + length - 1]]
        return first, spans_hash(self.hashes, _WORD_BASE, first, first + length)


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split all texts; ``lower`` ignores the case of A-Z."""
    raw, ends = bytes_of(texts), offsets_of(texts)
    if lower:
        raw = _LOWER[raw]
    n = len(raw)
    space = _SPACE[raw]
    first, last = np.ones(n + 1, bool), np.ones(n + 1, bool)
    first[1:n] = space[: max(0, n - 1)]
    first[ends[:-1]] = True
    last[: max(0, n - 1)] = space[1:]
    last[ends[1:] - 1] = True
    start = np.flatnonzero(first[:n] & ~space)
    stop = np.flatnonzero(last[:n] & ~space) + 1
    hashes = spans_hash(_BYTE_VALUES[raw], _BYTE_BASE, start, stop)
    text = np.searchsorted(ends, start, "right") - 1
    return Words(hashes, text, start, stop, np.searchsorted(text, np.arange(len(ends))))


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``length``-word shingles of each lower-cased text, in hash order.

    A text with fewer words has its whole sequence as the one shingle; a text
    without words has none. Returns all hashes and each text's bounds in them.
    """
    words = words_of(texts, lower=True)
    first, hashes = words.windows(length)
    owner = words.text[first]
    count = np.diff(words.bounds)
    short = np.flatnonzero((count > 0) & (count < length))
    whole = spans_hash(words.hashes, _WORD_BASE, words.bounds[short], words.bounds[short + 1])
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, whole])
    order = np.argsort(owner, kind="stable")
    owner, hashes = owner[order], hashes[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        hashes[a:b].sort()
    keep = np.ones(len(hashes), bool)
    keep[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[keep], np.concatenate([[0], np.cumsum(keep)])[bounds]
