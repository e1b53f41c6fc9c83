"""Packing of tokenized documents into as few training sequences as possible.

Documents longer than a sequence are cut into full pieces and one shorter first
piece; no other document is cut.  The pieces are dealt into blocks of bounded size by
a hash of their document, and each block is packed by itself: a best-fit start, then
a local search that moves documents between underfull sequences, or exchanges one
for one or one for two, whenever that makes the fuller one fuller (and so raises the
sum of squared fills), until sequences run empty and no such move is left.  A block wastes less than one
sequence more than a packing of everything at once would.
"""

from __future__ import annotations

import heapq
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.llm.byte_tokens import encoder_of

#: Documents packed together in one task.
BLOCK = 20_000


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Fill sequence after sequence, always with the longest item left that fits."""
    left: dict[int, list[int]] = defaultdict(list)
    for item, length in enumerate(lengths):
        left[length].append(item)
    some = sum(1 << length for length in left)
    bins = []
    while some:
        gap, items = capacity, []
        while fitting := some & ((2 << gap) - 1):
            length = fitting.bit_length() - 1
            items.append(left[length].pop())
            gap -= length
            if not left[length]:
                some ^= 1 << length
        bins.append(items)
    return bins


class _Search:
    """Underfull sequences, indexed by their gaps and by what they could hand over."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.bins, self.lengths = bins, lengths
        self.gaps = [capacity - sum(lengths[i] for i in items) for items in bins]
        self.changes = [0] * len(bins)
        self.capacity = capacity
        #: By the length handed over (0: nothing): the sequences, widest gap first.
        self.offers: list[list[tuple]] = [[] for _ in range(capacity + 1)]
        #: By the length handed over: no offer has a wider gap than this.
        self.widest = np.zeros(capacity + 1, np.int64)
        self._needed = np.arange(capacity, 0, -1)
        for b in range(len(bins)):
            self._offer(b)

    def _offer(self, b: int) -> None:
        gap, items, change = self.gaps[b], self.bins[b], self.changes[b]
        if gap <= 0 or not items:
            return
        # Items of one length are alike, so two of each are enough to offer.
        alike: dict[int, list[int]] = defaultdict(list)
        for i in items:
            alike[self.lengths[i]].append(i)
        handed = {0: ()}
        for length, own in alike.items():
            handed.setdefault(length, (own[0],))
        lengths = list(alike)
        for k, length in enumerate(lengths):
            if len(alike[length]) > 1:
                handed.setdefault(2 * length, tuple(alike[length][:2]))
            for other in lengths[k + 1 :]:
                handed.setdefault(length + other, (alike[length][0], alike[other][0]))
        for length, some in handed.items():
            heapq.heappush(self.offers[length], (-gap, b, change, some))
            if gap > self.widest[length]:
                self.widest[length] = gap

    def _taker(self, length: int, source: int) -> tuple | None:
        """Who takes an item of this length and hands over least for it."""
        for handed in np.flatnonzero(self.widest[:length] >= self._needed[self.capacity - length :]).tolist():
            offers, aside = self.offers[handed], []
            while offers:
                gap, b, change, items = offers[0]
                if change == self.changes[b] and b != source:
                    break
                heapq.heappop(offers)
                if b == source and change == self.changes[b]:
                    aside.append((gap, b, change, items))
            best = offers[0] if offers else None
            for offer in aside:
                heapq.heappush(offers, offer)
            self.widest[handed] = -offers[0][0] if offers else 0
            if best and -best[0] >= length - handed and self.gaps[best[1]] < self.gaps[source] + length - handed:
                return best
        return None

    def empty(self, source: int) -> bool:
        """Whether all items of a sequence found room elsewhere."""
        moved = True
        while moved and self.bins[source]:
            moved = False
            for item in sorted(self.bins[source], key=self.lengths.__getitem__, reverse=True):
                if taker := self._taker(self.lengths[item], source):
                    _, b, _, handed = taker
                    self.bins[b] = [i for i in self.bins[b] if i not in handed] + [item]
                    self.bins[source] = [i for i in self.bins[source] if i != item] + list(handed)
                    change = self.lengths[item] - sum(self.lengths[i] for i in handed)
                    self.gaps[b] -= change
                    self.gaps[source] += change
                    for k in (b, source):
                        self.changes[k] += 1
                        self._offer(k)
                    moved = True
                    break
        return not self.bins[source]


def pack(lengths: list[int], capacity: int) -> list[list[int]]:
    """Items of each sequence; every length is from 1 to ``capacity``."""
    bins = best_fit(lengths, capacity)
    least = -(-sum(lengths) // capacity)
    if len(bins) > least:
        search = _Search(bins, lengths, capacity)
        many, before = len(bins), None
        while many > least and before != sum(search.changes):
            before = sum(search.changes)
            for source in sorted(range(len(bins)), key=search.gaps.__getitem__, reverse=True):
                if many > least and search.bins[source] and search.gaps[source]:
                    many -= search.empty(source)
        bins = [items for items in search.bins if items]
    return bins


def token_pieces(documents: DataFrame, tokenizer: str, end: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document with ``end`` behind its ids.

    A null or empty text is one piece that holds ``end`` alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder_of(tokenizer).encode, np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encode(text.as_py() or "") + last
                many = len(ids) // 4
                start, piece = 0, 0
                stop = (many - 1) % capacity + 1
                while start < many:
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                    start, stop, piece = stop, stop + capacity, piece + 1
            columns = zip(*rows) if rows else [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(documents: DataFrame, tokenizer: str, end: int, capacity: int = 1024) -> DataFrame:
    """:func:`token_pieces` with the sequence of each piece and its place there.

    ``sequence_id`` numbers the sequences (with gaps), ``offset`` counts the tokens
    before the piece.  An empty table gives an empty result.
    """
    blocks = max(1, -(-documents.count() // BLOCK))

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for number, items in enumerate(pack(lengths, capacity)):
            at = 0
            for item in items:
                sequence[item], offset[item] = number, at
                at += lengths[item]
        return table.drop_columns(["block"]).append_column("sequence_id", pa.array(sequence + (key[0].as_py() << 32))).append_column("offset", pa.array(offset))

    pieces = token_pieces(documents, tokenizer, end, capacity).withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    return pieces.groupBy("block").applyInArrow(packed, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
