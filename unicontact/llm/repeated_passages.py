"""Removal of passages that repeat elsewhere, found through fixed-block anchors.

A repeated window of ``window`` words always contains one whole block of half that
length from the other text's non-overlapping blocks.  So only those blocks are
indexed, and every rolling window of a block's length probes the index.  Around the
hits, all full windows are compared by their own hashes: neighbouring windows that
repeat make up a maximal repeat.  A window is removed unless it is the first of its
kind by (doc_id, place); documents without a doc_id come after all others.

Probes, blocks and windows travel as packed keys (:mod:`unicontact.llm.counted_keys`),
one entry for a batch and distinct key, so a passage shared by very many documents
stays small.  Nothing is paired.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from unicontact.llm.counted_keys import ask, kept_batches, owners, packed, packed_keys, restored, totals_at, unpacked, unpacked_keys
from unicontact.llm.words import Words, runs_of, texts_of, windows_of, words_of

WINDOW = 20
#: Bits that tell blocks apart; more blocks only mean more windows to compare in full.
_BLOCK_BITS = 48
#: Stands for a missing doc_id where documents are put in order.
_LAST = np.iinfo(np.int64).max
_SPACED_WORD = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")


def _places(words: Words) -> np.ndarray:
    """Each word's place in its text."""
    return np.arange(len(words.hashes)) - np.repeat(np.cumsum(words.counts) - words.counts, words.counts)


def _probes(words: Words, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Flagged keys of all rolling block-sized windows, and where they start; the flag marks indexed blocks."""
    hashes, whole = windows_of(words, block)
    indexed = (_places(words) % block == 0).astype(np.uint64)
    at = np.flatnonzero(whole)
    return (hashes[at] >> np.uint64(64 - _BLOCK_BITS) & ~np.uint64(1)) | indexed[at], at


def _first_of(keys: np.ndarray) -> np.ndarray:
    """Whether each key is the first of its kind in the array."""
    order = np.argsort(keys, kind="stable")
    first = np.zeros(len(keys), bool)
    first[order[runs_of(keys[order])]] = True
    return first


def _candidates(parts: int, window: int) -> Callable:
    """Full windows around the hits of a batch, packed for their owners."""

    def found(key: tuple, batch: pa.Table, answers: pa.Table) -> pa.Table:
        rows = restored(batch["rows"][0].as_py())
        words = words_of(texts_of(rows["text"]))
        flagged, at = _probes(words, window // 2)
        hits = np.zeros(len(words.hashes) + window, np.int64)
        hits[at] = totals_at(flagged, answers, 0) > (flagged & np.uint64(1)).astype(np.int64)
        before = np.append(0, np.cumsum(hits))
        hashes, whole = windows_of(words, window)
        near = before[np.arange(len(hashes)) + window // 2 + 1] > before[: len(hashes)]
        at = np.flatnonzero(whole & near)
        order = at[np.argsort(hashes[at], kind="stable")]
        starts = runs_of(hashes[order])
        many = np.diff(np.append(starts, len(order)))
        keys, first = hashes[order[starts]], order[starts]
        doc_ids = np.repeat(np.asarray(rows["doc_id"].fill_null(_LAST)), words.counts)[first]
        bounds = owners(keys, 64, parts)
        some = [(p, slice(bounds[p], bounds[p + 1])) for p in range(parts) if bounds[p] < bounds[p + 1]]
        binary = lambda values: pa.array([packed(values[own]) for _, own in some], pa.binary())
        return pa.table({
            "batch": pa.array([key[0].as_py()] * len(some), pa.int64()), "part": pa.array([p for p, _ in some], pa.int32()),
            "keys": pa.array([packed_keys(keys[own]) for _, own in some], pa.binary()),
            "doc_ids": binary(doc_ids), "again": binary(many > 1),
        })

    return found


def _repeated(table: pa.Table) -> pa.Table:
    """For each batch its windows that the corpus holds twice or more, and whether the first of all is its own."""
    # Documents that share a doc_id, or have none, go by their batches: for all their windows in the same order.
    table = table.sort_by("batch")
    keys = [unpacked_keys(x) for x in table["keys"].to_pylist()]
    lengths = np.cumsum([len(x) for x in keys])
    keys = np.concatenate(keys)
    joined = lambda name, kind: np.concatenate([unpacked(x, kind) for x in table[name].to_pylist()])
    order = np.lexsort((joined("doc_ids", "<i8"), keys))
    starts = runs_of(keys[order])
    many = np.diff(np.append(starts, len(keys)))
    first, shared = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    first[order[starts]] = True
    shared[order] = np.repeat(many > 1, many)
    shared |= joined("again", "?")
    split = lambda values: np.split(values, lengths[:-1])
    own = [(packed_keys(k[s]), packed(f[s])) for k, s, f in zip(split(keys), split(shared), split(first))]
    return pa.table({"batch": table["batch"], "part": table["part"], "keys": pa.array([k for k, _ in own], pa.binary()), "first": pa.array([f for _, f in own], pa.binary())})


def _removed(words: Words, answers: pa.Table, window: int) -> np.ndarray:
    """Which words of a batch a later copy of a window covers."""
    rows = sorted(zip(answers["part"].to_pylist(), answers["keys"].to_pylist(), answers["first"].to_pylist()))
    keys = np.concatenate([np.zeros(0, np.uint64), *(unpacked_keys(k) for _, k, _ in rows)])
    own = np.concatenate([np.zeros(0, bool), *(unpacked(f, "?") for _, _, f in rows)])
    change = np.zeros(len(words.hashes) + 1, np.int64)
    if len(keys):
        hashes, whole = windows_of(words, window)
        few = np.zeros(1 << 22, bool)
        few[keys >> np.uint64(42)] = True
        at = np.flatnonzero(whole & few[hashes >> np.uint64(42)])
        found = np.minimum(np.searchsorted(keys, hashes[at]), len(keys) - 1)
        at, found = at[keys[found] == hashes[at]], found[keys[found] == hashes[at]]
        later = at[~(own[found] & _first_of(found))]
        change[later] += 1
        change[later + window] -= 1
    return np.cumsum(change[:-1]) > 0


def _without(documents: DataFrame, window: int, result: Callable, schema) -> DataFrame:
    """``result(rows, counts, removed)`` of every batch: words of each text, and which words go."""
    batches = kept_batches(documents)
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hits = ask(batches, lambda rows: [_probes(words_of(texts_of(rows["text"])), window // 2)[0]], [_BLOCK_BITS])
    windows = batches.groupBy("batch").cogroup(hits.groupBy("batch")).applyInArrow(
        _candidates(parts, window), "batch long, part int, keys binary, doc_ids binary, again binary"
    )
    repeated = windows.groupBy("part").applyInArrow(_repeated, "batch long, part int, keys binary, first binary").checkpoint()

    def finished(batch: pa.Table, answers: pa.Table) -> pa.Table:
        rows = restored(batch["rows"][0].as_py())
        words = words_of(texts_of(rows["text"]))
        return pa.Table.from_batches([result(rows, words.counts, _removed(words, answers, window))])

    return batches.groupBy("batch").cogroup(repeated.groupBy("batch")).applyInArrow(finished, schema)


def _by_text(rows: pa.RecordBatch, counts: np.ndarray, removed: np.ndarray) -> Iterator[tuple[str | None, np.ndarray]]:
    ends = np.cumsum(counts)
    for text, start, end in zip(rows["text"], ends - counts, ends):
        yield text.as_py(), removed[start:end]


def remove_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, with all their columns, without words that a repeated window covers.

    The first copy of each passage stays.  Texts without such words stay as they are;
    from others the words go with the white space behind them, which may leave an
    empty text.  Null texts stay null.  Rows without a doc_id count as the last; of
    rows with one doc_id, either may count as the first.
    """

    def cut(rows: pa.RecordBatch, counts: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        texts = [
            b"".join(compress(_SPACED_WORD.findall(text.encode()), ~gone)).decode() if gone.any() else text
            for text, gone in _by_text(rows, counts, removed)
        ]
        at = rows.schema.get_field_index("text")
        return rows.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    return _without(documents, window, cut, documents.schema)


def digest_without_repeats(documents: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what :func:`remove_repeats` keeps, as
    a SHA-256 digest of the kept words with one space between.  Null texts have no words."""

    def digest(rows: pa.RecordBatch, counts: np.ndarray, removed: np.ndarray) -> pa.RecordBatch:
        gone, digests = [], []
        for text, own in _by_text(rows, counts, removed):
            gone.append(int(own.sum()))
            digests.append(hashlib.sha256(b" ".join(compress((text or "").encode().split(), ~own))).hexdigest())
        return pa.RecordBatch.from_arrays([rows["doc_id"], pa.array(counts), pa.array(gone, pa.int64()), pa.array(digests)], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    return _without(documents.select("doc_id", "text"), window, digest, "doc_id long, n_words long, n_removed long, kept_sha256 string")
