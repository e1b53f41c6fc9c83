"""Words of whole texts as 64-bit hashes, found for many documents at once.

The functions run inside Spark tasks on Arrow columns.  A word is a run of bytes
between separators; its hash is a polynomial over its bytes, read off running
sums, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed in one step; a longer document is a step of its own.
STEP_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES[[b + 32 if 65 <= b <= 90 else b for b in range(256)]]

#: Space, tab, line breaks, vertical tab and form feed.
SPACES = np.isin(np.arange(256), [32, *range(9, 14)])
#: Every ASCII byte that is neither a letter nor a digit.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


class Texts(NamedTuple):
    """UTF-8 bytes of consecutive texts and where each begins (and the last ends)."""

    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Hashes of the words of consecutive texts, and how many words each text has."""

    hashes: np.ndarray
    counts: np.ndarray


def texts_of(column: pa.Array | pa.ChunkedArray) -> Texts:
    """The bytes behind a string column; nulls are empty texts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return Texts(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def steps(offsets: np.ndarray, most: int = STEP_BYTES) -> Iterator[slice]:
    """Slices of texts that hold ``most`` bytes at most, or one longer text."""
    at, n = 0, len(offsets) - 1
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, side="right")) - 1)
        yield slice(at, to)
        at = to


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    hashes = hashes ^ (hashes >> np.uint64(30))
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    hashes ^= hashes >> np.uint64(27)
    hashes *= np.uint64(0x94D049BB133111EB)
    hashes ^= hashes >> np.uint64(31)
    return hashes


_powers: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the powers 0 ... n-1, modulo 2**64."""
    known = _powers.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, STEP_BYTES + 1), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if n <= STEP_BYTES + 1:
            _powers[int(base)] = known
    return known[:n]


def runs_of(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins in a sorted array."""
    if not len(ordered):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values (much faster than ``np.unique`` on hashes)."""
    ordered = np.sort(values)
    return ordered[runs_of(ordered)]


class Spelled(NamedTuple):
    """Word places in a piece of text, with what hashes any part of a word."""

    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray
    sums: np.ndarray

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the bytes from each start to each end; equal bytes hash alike."""
        inverse = powers(_BASE_INVERSE, len(self.sums))
        return mix((self.sums[ends] - self.sums[starts]) * inverse[starts])


def spelled(texts: Texts, part: slice, separators: np.ndarray, lower: bool) -> Spelled:
    offsets = texts.offsets[part.start : part.stop + 1]
    data, offsets = texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]
    inside = ~separators[data]
    before = np.concatenate([[False], inside])
    before[offsets] = False
    after = np.concatenate([inside, [False]])
    after[offsets] = False
    starts = np.flatnonzero(inside & ~before[:-1])
    ends = np.flatnonzero(inside & ~after[1:]) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * powers(_BASE, len(data)), out=sums[1:])
    return Spelled(starts, ends, np.diff(np.searchsorted(starts, offsets)), sums)


def words_of(texts: Texts, separators: np.ndarray = SPACES, lower: bool = False) -> Words:
    """Every word of every text in order; ``lower`` folds A-Z to a-z first."""
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for part in steps(texts.offsets):
        found = spelled(texts, part, separators, lower)
        hashes.append(found.hashes(found.starts, found.ends))
        counts.append(found.counts)
    return Words(np.concatenate(hashes), np.concatenate(counts))


def windows_of(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each place on, and whether they lie in one text.

    Hashes at places where the text ends earlier mean nothing.
    """
    n = len(words.hashes)
    joined = np.zeros(n, np.uint64)
    for k in range(min(size, n)):
        joined[: n - k] = joined[: n - k] * np.uint64(0xD6E8FEB86659FD93) + words.hashes[k:]
    ends = np.repeat(np.cumsum(words.counts), words.counts)
    return mix(joined), np.arange(n) + size <= ends
