"""Stretches of text that repeat themselves: the maximal runs of words with a period.

A run is a stretch whose words ``q`` apart are identical, at least two periods long, that
no neighbouring word extends; ``q`` is its smallest period.  For each period ``p`` the
places 0, p, 2p, ... form a grid, and a run of two periods always holds a grid place and
the next one.  So only neighbouring grid places with equal words are extended, to both
sides: about n log n comparisons for n words.

How far two places agree is answered in constant time.  Only the suffixes at a difference
cover of the places are sorted; two places reach cover places at equal distance within
``MODULUS`` words, which are compared one by one, and from there a range minimum over the
sorted suffixes tells how many whole blocks agree.

Texts are independent, so each is handled where it lies and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unicontact.llm.words import Texts, Words, mix, steps, texts_of, words_of

#: Every difference modulo MODULUS is one of two members of COVER.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])
#: Least words in a run.
MIN_LENGTH = 12
#: Text searched in one step; a longer document is a step of its own.
STEP_BYTES = 1 << 20

_RUNS = "array<struct<start: long, length: long, period: long>>"


def _shifts() -> np.ndarray:
    """For places i and j: how far to go until both are in the cover, by (i, j) modulo MODULUS."""
    shifts = np.full((MODULUS, MODULUS), MODULUS)
    for a in COVER:
        for b in COVER:
            for i in range(MODULUS):
                shift = (a - i) % MODULUS
                j = (b - shift) % MODULUS
                shifts[i, j] = min(shifts[i, j], shift)
    return shifts


_SHIFTS = _shifts()


def _ranks(keys: np.ndarray) -> np.ndarray:
    """Dense ranks of values."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    return ranks


class Agreement:
    """How many words agree from two places of a text on.

    The last words of ``hashes`` must differ from all others, or places past the end are read.
    """

    def __init__(self, hashes: np.ndarray):
        ends = mix(np.arange(1, 2 * MODULUS + 1, dtype=np.uint64) << np.uint64(40))
        self.hashes = np.concatenate([hashes, ends])
        places = (np.arange(len(hashes) // MODULUS + 1)[:, None] * MODULUS + COVER).ravel()
        blocks = np.zeros(len(places), np.uint64)
        for k in range(MODULUS):
            blocks = blocks * np.uint64(0xD6E8FEB86659FD93) + self.hashes[places + k]
        # Ranks of 1, 2, 4, ... successive blocks; a place's next block is len(COVER) places on.
        levels = [_ranks(mix(blocks))]
        while levels[-1].max() < len(places) - 1:
            step = len(COVER) << (len(levels) - 1)
            after = np.zeros(len(places), np.int64)
            after[: max(0, len(places) - step)] = levels[-1][step:] + 1
            levels.append(_ranks(levels[-1] * (len(places) + 1) + after))
        self.rank = levels[-1]
        order = np.argsort(self.rank)
        self.least = [self._neighbours(levels, order)]
        while 2 << (len(self.least) - 1) <= len(order):
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Equal blocks of each sorted suffix and the one before it."""
        blocks = np.zeros(len(order), np.int64)
        left, right = order[:-1].copy(), order[1:].copy()
        for k in range(len(levels) - 1, -1, -1):
            inside = np.maximum(left, right) < len(order)
            same = np.zeros(len(left), bool)
            same[inside] = levels[k][left[inside]] == levels[k][right[inside]]
            blocks[1:][same] += 1 << k
            left[same] += len(COVER) << k
            right[same] += len(COVER) << k
        return blocks

    def _step(self, left: np.ndarray, right: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from each pair of places on, up to ``most``, compared one by one."""
        found = np.zeros(len(left), np.int64)
        active = np.flatnonzero(most > 0)
        for k in range(MODULUS):
            active = active[self.hashes[left[active] + k] == self.hashes[right[active] + k]]
            found[active] += 1
            active = active[most[active] > k + 1]
            if not len(active):
                break
        return found

    def of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Equal words from each pair of different places on."""
        shifts = _SHIFTS[left % MODULUS, right % MODULUS]
        found = self._step(left, right, shifts)
        go_on = np.flatnonzero(found == shifts)
        a, b = left[go_on] + shifts[go_on], right[go_on] + shifts[go_on]
        index = lambda at: at // MODULUS * len(COVER) + np.searchsorted(COVER, at % MODULUS)
        inside = np.maximum(a, b) < len(self.rank) // len(COVER) * MODULUS
        go_on, a, b = go_on[inside], a[inside], b[inside]
        first, last = np.sort([self.rank[index(a)], self.rank[index(b)]], axis=0)
        level = np.frexp((last - first).astype(float))[1] - 1
        blocks = np.zeros(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            blocks[at] = np.minimum(self.least[k][first[at] + 1], self.least[k][last[at] + 1 - (1 << k)])
        blocks *= MODULUS
        found[go_on] += blocks + self._step(a + blocks, b + blocks, np.full(len(a), MODULUS))
        return found


class Runs(NamedTuple):
    """Runs by text, start and period; ``starts`` count from each text's first word."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    periods: np.ndarray


def runs_in(words: Words, min_length: int = MIN_LENGTH) -> Runs:
    """All runs of consecutive texts."""
    ends = np.cumsum(words.counts)
    # A word of its own behind every text keeps runs from crossing into the next.
    hashes = np.insert(words.hashes, ends, mix(np.arange(1, len(ends) + 1, dtype=np.uint64)))
    grid, periods = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for p in range(1, int(words.counts.max(initial=0)) // 2 + 1):
        on_grid = hashes[::p]
        same = np.flatnonzero(on_grid[1:] == on_grid[:-1])
        if len(same):
            grid.append(same * p)
            periods.append(np.full(len(same), p))
    grid, periods = np.concatenate(grid), np.concatenate(periods)
    if not len(grid):
        return Runs(grid, grid, grid, grid)
    after = Agreement(hashes).of(grid, grid + periods)
    last = len(hashes) - 1
    before = Agreement(hashes[::-1]).of(last - grid, last - grid - periods) - 1
    start, length = grid - before, before + periods + after
    whole = length >= np.maximum(2 * periods, min_length)
    start, length, periods = start[whole], length[whole], periods[whole]
    order = np.lexsort((periods, length, start))
    start, length, periods = start[order], length[order], periods[order]
    # Multiples of a run's smallest period find it again.
    first = np.ones(len(start), bool)
    first[1:] = (start[1:] != start[:-1]) | (length[1:] != length[:-1])
    start, length, periods = start[first], length[first], periods[first]
    order = np.lexsort((periods, start))
    start, length, periods = start[order], length[order], periods[order]
    begins = ends - words.counts + np.arange(len(ends))
    texts = np.searchsorted(begins, start, side="right") - 1
    return Runs(texts, start - begins[texts], length, periods)


def _repeats(runs: Runs, counts: np.ndarray) -> np.ndarray:
    """Which words some run holds after its first period."""
    change = np.zeros(int(counts.sum()) + 1, np.int64)
    begins = (np.cumsum(counts) - counts)[runs.texts] + runs.starts
    np.add.at(change, begins + runs.periods, 1)
    np.add.at(change, begins + runs.lengths, -1)
    return np.cumsum(change[:-1]) > 0


def _mapped(documents: DataFrame, min_length: int, result: Callable, schema) -> DataFrame:
    """``result(rows, runs, counts, collapsed)`` of the documents, some at a time."""

    def found(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrived:
            texts = texts_of(batch["text"])
            for part in steps(texts.offsets, STEP_BYTES):
                rows = batch.slice(part.start, part.stop - part.start)
                offsets = texts.offsets[part.start : part.stop + 1]
                words = words_of(Texts(texts.data[offsets[0] : offsets[-1]], offsets - offsets[0]))
                runs = runs_in(words, min_length)
                kept, ends = ~_repeats(runs, words.counts), np.cumsum(words.counts)
                collapsed = [
                    b" ".join(compress((text.as_py() or "").encode().split(), kept[end - many : end])).decode()
                    for text, many, end in zip(rows["text"], words.counts, ends)
                ]
                yield result(rows, runs, words.counts, collapsed)

    return documents.mapInArrow(found, schema)


def find_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(doc_id, n_words, runs, collapsed) for every row of ``documents``.

    ``runs`` lists start, length and smallest period in words, by start, then period, of
    every run of ``min_length`` words or more.  ``collapsed`` is the text without the words
    that a run holds after its first period, joined by one space.  Null and blank texts have
    no runs and an empty ``collapsed``.  Repeated rows are judged alike, each by itself; a
    null doc_id stays null, and other columns are left out.
    """

    def listed(rows: pa.RecordBatch, runs: Runs, counts: np.ndarray, collapsed: list[str]) -> pa.RecordBatch:
        offsets = np.searchsorted(runs.texts, np.arange(len(rows) + 1)).astype(np.int32)
        values = pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in runs[1:]], ["start", "length", "period"])
        return pa.RecordBatch.from_arrays(
            [rows["doc_id"], pa.array(counts, pa.int64()), pa.ListArray.from_arrays(offsets, values), pa.array(collapsed, pa.string())],
            ["doc_id", "n_words", "runs", "collapsed"],
        )

    return _mapped(documents.select("doc_id", "text"), min_length, listed, f"doc_id long, n_words long, runs {_RUNS}, collapsed string")


def collapse_runs(documents: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """The documents, with all their columns, each run cut to its first period.

    Texts without a run stay as they are, null ones too; the words of the others are joined
    by one space.
    """

    def cut(rows: pa.RecordBatch, runs: Runs, counts: np.ndarray, collapsed: list[str]) -> pa.RecordBatch:
        texts = rows["text"].to_pylist()
        for k in np.unique(runs.texts):
            texts[k] = collapsed[k]
        at = rows.schema.get_field_index("text")
        return rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return _mapped(documents, min_length, cut, documents.schema)
