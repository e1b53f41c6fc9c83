"""Corpus-wide counts of hashed keys, asked for and answered in compact batches.

Counting every n-gram of a corpus as a row of its own would shuffle many times the
text.  Instead each batch of documents sends its distinct keys once, sorted and
packed, to the partitions that own their ranges.  These add up the batches' counts
and answer in the order asked, and the answers meet the batch's documents again.

A key carries a flag in its lowest bit; what is counted are the flagged occurrences.
A very frequent key costs its owner one entry for a batch, not one for an occurrence.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from unicontact.llm.words import runs_of, steps, texts_of
from unicontact.session import ensure_checkpointing

#: Text in a batch; a longer document is a batch of its own.
BATCH_BYTES = 12 << 20


class Batch(NamedTuple):
    """Documents read together, in order of doc_id, and a number that names them."""

    number: int
    rows: pa.RecordBatch


def packed(values: np.ndarray) -> bytes:
    return zstandard.ZstdCompressor(level=1).compress(values.tobytes())


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.ZstdDecompressor().decompress(data), kind)


def packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their gaps, in 32 bits each where all gaps allow it."""
    gaps = np.diff(keys, prepend=keys[:1])
    kind = "<u4" if not len(keys) or gaps.max() < 1 << 32 else "<u8"
    return kind[2].encode() + (int(keys[0]) if len(keys) else 0).to_bytes(8, "little") + packed(gaps.astype(kind))


def unpacked_keys(data: bytes) -> np.ndarray:
    gaps = unpacked(data[9:], f"<u{data[:1].decode()}").astype(np.uint64)
    return np.cumsum(gaps, dtype=np.uint64) + np.uint64(int.from_bytes(data[1:9], "little"))


def batches_of(arrived: Iterator[pa.RecordBatch]) -> Iterator[Batch]:
    """Batches by size.  Where they end also depends on the columns read."""
    task, index = TaskContext.get(), 0
    for rows in arrived:
        for part in steps(texts_of(rows["text"]).offsets, BATCH_BYTES):
            some = rows.slice(part.start, part.stop - part.start)
            some = some.take(pa.compute.sort_indices(some["doc_id"]))
            ids = zlib.crc32(np.asarray(some["doc_id"].fill_null(-1)).tobytes())
            yield Batch((task.partitionId() if task else 0) << 44 | (index & 0xFFF) << 32 | ids, some)
            index += 1


def stored_batches(documents: DataFrame) -> DataFrame:
    """(batch, rows): every batch with all its columns as one compressed value."""

    def stored(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_of(arrived):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=5))) as writer:
                writer.write_batch(batch.rows)
            yield pa.RecordBatch.from_arrays([pa.array([batch.number]), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["batch", "rows"])

    return documents.mapInArrow(stored, "batch long, rows binary")


def kept_batches(documents: DataFrame) -> DataFrame:
    """:func:`stored_batches` written once to the shared folder, for any number of passes.

    They are dealt by number before, so that answers meet them without another shuffle.
    """
    spark = documents.sparkSession
    ensure_checkpointing(spark)
    batches = stored_batches(documents).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "batch")
    # The result of an adaptive plan does not tell how it was dealt, and every pass would shuffle all texts again.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return batches.checkpoint()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def restored(rows: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(rows).read_next_batch()


def owners(keys: np.ndarray, bits: int, parts: int) -> np.ndarray:
    """Where the keys of each of ``parts`` equal ranges of ``bits``-bit values begin and end."""
    edges = np.array([(k << bits) // parts for k in range(1, parts)], np.uint64)
    return np.concatenate([[0], np.searchsorted(keys, edges), [len(keys)]])


def ask(batches: DataFrame, keys_of: Callable[[pa.RecordBatch], list[np.ndarray]], bits: list[int]) -> DataFrame:
    """Total counts of all keys of each of the :func:`kept_batches`.

    ``keys_of`` gives arrays of flagged keys of a batch, one for each kind of key;
    ``bits`` says how wide each kind is.  Returns (batch, kind, part, totals,
    n_distinct, n_flagged); the last two, summed over rows, count the kind's
    distinct flagged keys and flagged occurrences.
    """
    parts = int(batches.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def asked(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, rows in ((n.as_py(), r.as_py()) for some in arrived for n, r in zip(some["batch"], some["rows"])):
            for kind, flagged in enumerate(keys_of(restored(rows))):
                flagged = np.sort(flagged)
                starts = runs_of(flagged >> np.uint64(1))
                keys = flagged[starts] >> np.uint64(1)
                counts = np.add.reduceat(flagged & np.uint64(1), starts).astype(np.uint32) if len(starts) else np.zeros(0, np.uint32)
                bounds = owners(keys, bits[kind] - 1, parts)
                some = [(p, slice(bounds[p], bounds[p + 1])) for p in range(parts) if bounds[p] < bounds[p + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([number] * len(some), pa.int64()),
                        pa.array([kind] * len(some), pa.int32()),
                        pa.array([p for p, _ in some], pa.int32()),
                        pa.array([packed_keys(keys[own]) for _, own in some], pa.binary()),
                        pa.array([packed(counts[own]) for _, own in some], pa.binary()),
                    ],
                    ["batch", "kind", "part", "keys", "counts"],
                )

    def answered(table: pa.Table) -> pa.Table:
        keys = [unpacked_keys(x) for x in table["keys"].to_pylist()]
        lengths = np.cumsum([len(x) for x in keys])
        keys = np.concatenate(keys)
        counts = np.concatenate([unpacked(x, "<u4") for x in table["counts"].to_pylist()]).astype(np.int64)
        order = np.argsort(keys)
        starts = runs_of(keys[order])
        sums = np.add.reduceat(counts[order], starts)
        totals = np.empty(len(keys), np.int64)
        totals[order] = np.repeat(sums, np.diff(np.append(starts, len(keys))))
        first = np.zeros(len(table), np.int64)
        first[0] = 1
        return pa.table({
            "batch": table["batch"], "kind": table["kind"], "part": table["part"],
            "totals": pa.array([packed(x) for x in np.split(totals, lengths[:-1])], pa.binary()),
            "n_distinct": first * int((sums > 0).sum()), "n_flagged": first * int(sums.sum()),
        })

    rows = batches.mapInArrow(asked, "batch long, kind int, part int, keys binary, counts binary")
    return rows.groupBy("kind", "part").applyInArrow(answered, "batch long, kind int, part int, totals binary, n_distinct long, n_flagged long")


def totals_at(flagged: np.ndarray, answers: pa.Table, kind: int) -> np.ndarray:
    """The corpus-wide total of each key of a batch, in the order of ``flagged``."""
    own = sorted((part, totals) for k, part, totals in zip(*(answers[c].to_pylist() for c in ("kind", "part", "totals"))) if k == kind)
    totals = np.concatenate([np.zeros(0, np.int64), *(unpacked(x, "<i8") for _, x in own)])
    keys = flagged >> np.uint64(1)
    order = np.argsort(keys)
    starts = runs_of(keys[order])
    found = np.empty(len(keys), np.int64)
    found[order] = np.repeat(totals, np.diff(np.append(starts, len(keys))))
    return found
