"""Exact top-k search: the best inner products of each query with all vectors.

The score that a vector must reach is located before any vector is chosen.  Each pass
scores all vectors and counts, per query, how many scores fall into each of 1024
equal ranges; the range that holds the k-th best is divided again in the next pass until
it is a single score.  A last pass keeps the scores above it, and of those equal to it as
many as are missing, by least vec_id.

Queries and vectors are dealt into blocks of a bounded size, and a task compares one block
of each.  A task's counts below its own k-th best cannot matter to the whole, so it
reports at most k ranges for a query, and no task or driver ever holds all scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from unicontact.llm.counted_keys import packed, unpacked
from unicontact.session import ensure_checkpointing

#: Each pass tells 2 to this power ranges of scores apart.
BINS_LOG2 = 10
#: Vectors in a block, and queries that travel and are counted together.
BLOCK = 1 << 16
SLICE = 1 << 12
#: Scores held at once.
_SCORES = 1 << 21

_SLICE_KEYS = ["size", "row_block", "slice"]
_SLICE = [(key, pa.int32()) for key in _SLICE_KEYS]
_COUNTS = pa.schema([*_SLICE, ("places", pa.binary()), ("counts", pa.binary())])
_FOUND = pa.schema([*_SLICE, ("place", pa.int32()), ("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])
_STATES = "size int, row_block int, slice int, low binary, above binary"


def _blocks(vectors: DataFrame, name: str, many: int, most: int) -> DataFrame:
    """Vectors of one size packed ``most`` at a time; ``name`` numbers the ``many`` blocks that they belong to."""

    def stored(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}
        slices = iter(range(1 << 62))

        def block(size: int, ids: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            norm = float(np.sqrt((values.astype(float) ** 2).sum(1).max(initial=0)))
            row = [size, TaskContext.get().partitionId(), next(slices), packed(ids), packed(values), norm]
            return pa.RecordBatch.from_pylist([dict(zip(["size", name, "slice", "ids", "values", "norm"], row))], schema)

        for rows in arrived:
            lists = rows["vector"]
            sizes = np.asarray(lists.value_lengths())
            ids, flat = np.asarray(rows["vec_id"]), np.asarray(lists.flatten())
            starts = np.cumsum(sizes) - sizes
            for size in np.unique(sizes).tolist():
                own = np.flatnonzero(sizes == size)
                held = waiting.setdefault(size, [np.zeros(0, np.int64), np.zeros((0, size), np.int64)])
                held[0] = np.concatenate([held[0], ids[own]])
                held[1] = np.concatenate([held[1], flat[starts[own][:, None] + np.arange(size)]])
                while len(held[0]) >= most:
                    yield block(size, held[0][:most], held[1][:most])
                    held[:] = held[0][most:], held[1][most:]
        for size, held in waiting.items():
            if len(held[0]):
                yield block(size, *held)

    schema = pa.schema([("size", pa.int32()), (name, pa.int32()), ("slice", pa.int32()), ("ids", pa.binary()), ("values", pa.binary()), ("norm", pa.float64())])
    return vectors.repartition(many).mapInArrow(stored, f"size int, {name} int, slice int, ids binary, values binary, norm double").checkpoint()


def _products(left: np.ndarray, right: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Exact inner products of some rows of ``left`` at a time with all of ``right``."""
    bound = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * max(1, left.shape[1])
    if bound >= 1 << 63:
        raise ValueError("scores must fit 64 bits")
    kind = np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64
    left, right = left.astype(kind), right.astype(kind).T
    step = max(1, _SCORES // max(1, right.shape[1]))
    for at in range(0, len(left), step):
        part = slice(at, min(at + step, len(left)))
        yield part, (left[part] @ right).astype(np.int64)


def _compared(queries: DataFrame, vectors: DataFrame, each: Callable, schema: pa.Schema) -> DataFrame:
    """``each(query row, part, scores, own, vec_ids)`` for every slice of queries with every block of vectors.

    ``own`` marks the scores of a query with a vector of its own id.
    """

    def compared(key: tuple, some: pa.Table, others: pa.Table) -> pa.Table:
        found, size = [schema.empty_table()], key[0].as_py()
        for vectors_ids, values in zip(others["ids"].to_pylist(), others["values"].to_pylist()):
            ids = unpacked(vectors_ids, "<i8")
            right = unpacked(values, "<i8").reshape(len(ids), size)
            order = np.argsort(ids, kind="stable")
            for row in some.to_pylist():
                query_ids = unpacked(row["ids"], "<i8")
                first, last = (np.searchsorted(ids[order], query_ids, side=side) for side in ("left", "right"))
                for part, scores in _products(unpacked(row["values"], "<i8").reshape(len(query_ids), size), right):
                    own = np.zeros(scores.shape, bool)
                    for k in np.flatnonzero(last[part] > first[part]):
                        own[k, order[first[part][k] : last[part][k]]] = True
                    found.append(each(row, part, scores, own, ids))
        return pa.concat_tables(found)

    keys = ["size", "row_block", "column_block"]
    return queries.groupBy(keys).cogroup(vectors.groupBy(keys)).applyInArrow(compared, from_arrow_schema(schema))


def _started(lowest: int) -> Callable:
    """At first any score from ``lowest`` on may be the k-th best."""

    def started(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrived:
            many = [len(unpacked(ids, "<i8")) for ids in rows["ids"].to_pylist()]
            low, above = ([packed(np.full(n, value, np.int64)) for n in many] for value in (lowest, 0))
            yield pa.RecordBatch.from_arrays([*rows.columns[:3], pa.array(low, pa.binary()), pa.array(above, pa.binary())], [*_SLICE_KEYS, "low", "above"])

    return started


def _counted(k: int, shift: int, bins: int) -> Callable:
    """Counts of scores by range, for the ranges that can hold a query's k-th best."""

    def counted(row: dict, part: slice, scores: np.ndarray, own: np.ndarray, ids: np.ndarray) -> pa.Table:
        low, above = unpacked(row["low"], "<i8")[part], unpacked(row["above"], "<i8")[part]
        # The first and the last column take what is below and above all ranges.
        at = np.clip((scores - low[:, None]) >> shift, -1, bins) + 1
        at[own] = 0
        at += np.arange(len(at))[:, None] * (bins + 2)
        counts = np.bincount(at.ravel(), minlength=len(at) * (bins + 2)).reshape(len(at), bins + 2)[:, 1:-1]
        better = above[:, None] + np.cumsum(counts[:, ::-1], 1)[:, ::-1] - counts
        queries, places = np.nonzero((counts > 0) & (better < k))
        return pa.table({
            "size": pa.array([row["size"]], pa.int32()), "row_block": pa.array([row["row_block"]], pa.int32()), "slice": pa.array([row["slice"]], pa.int32()),
            "places": pa.array([packed((queries + part.start) * bins + places)], pa.binary()), "counts": pa.array([packed(counts[queries, places])], pa.binary()),
        })

    return counted


def _narrowed(k: int, shift: int, bins: int) -> Callable:
    """The lower end of the range that holds each query's k-th best, and how many scores lie above the range."""

    def narrowed(key: tuple, states: pa.Table, counts: pa.Table) -> pa.Table:
        row = states.to_pylist()[0]
        low, above = unpacked(row["low"], "<i8"), unpacked(row["above"], "<i8")
        total = np.zeros(len(low) * bins, np.int64)
        for places, many in zip(counts["places"].to_pylist(), counts["counts"].to_pylist()):
            total[unpacked(places, "<i8")] += unpacked(many, "<i8")
        total = total.reshape(len(low), bins)
        reached = above[:, None] + np.cumsum(total[:, ::-1], 1)[:, ::-1]
        # With fewer than k scores in all, the lowest range is the one.
        found = np.maximum((reached >= k).sum(1) - 1, 0)
        at = np.arange(len(low))
        above = reached[at, found] - total[at, found]
        return pa.table({"size": states["size"], "row_block": states["row_block"], "slice": states["slice"], "low": pa.array([packed(low + (found << shift))], pa.binary()), "above": pa.array([packed(above)], pa.binary())})

    return narrowed


def _chosen(k: int) -> Callable:
    """Scores above the k-th best, and those equal to it that may be needed."""

    def chosen(row: dict, part: slice, scores: np.ndarray, own: np.ndarray, ids: np.ndarray) -> pa.Table:
        low, above = unpacked(row["low"], "<i8")[part], unpacked(row["above"], "<i8")[part]
        queries, places = np.nonzero((scores > low[:, None]) & ~own)
        tied_queries, tied = np.nonzero((scores == low[:, None]) & ~own)
        order = np.lexsort((ids[tied], tied_queries))
        tied_queries, tied = tied_queries[order], tied[order]
        first = np.searchsorted(tied_queries, np.arange(len(low)))
        some = np.arange(len(tied)) - first[tied_queries] < (k - above)[tied_queries]
        queries, places = np.concatenate([queries, tied_queries[some]]), np.concatenate([places, tied[some]])
        many = len(queries)
        same = lambda name: pa.array(np.full(many, row[name]), pa.int32())
        return pa.table({
            "size": same("size"), "row_block": same("row_block"), "slice": same("slice"), "place": pa.array(queries + part.start, pa.int32()),
            "query_id": unpacked(row["ids"], "<i8")[part][queries], "vec_id": ids[places], "score": scores[queries, places],
        })

    return chosen


def search_exactly(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` vectors with the highest inner product for every query.

    Both tables hold ``vec_id`` and ``vector``, an array of integers; other columns are left
    out.  A vector is never found for a query of its own id.  Ties go to the smaller vec_id.
    Rows without an id, without a vector or with a null in it take no part, and vectors only
    meet those of their own length.  Repeated rows count as often as they occur: a query asked
    twice is answered twice, and a vector stored twice is found twice.  Fewer than ``k`` others
    are all returned; without any, a query has no row.
    """
    spark = vectors.sparkSession
    ensure_checkpointing(spark)
    whole = lambda rows: rows.select("vec_id", F.col("vector").cast("array<long>").alias("vector")).where("vec_id is not null and vector is not null and forall(vector, x -> x is not null)")
    queries, vectors = whole(queries), whole(vectors)
    rows, columns = queries.count() // BLOCK + 1, max(vectors.count() // BLOCK + 1, spark.sparkContext.defaultParallelism)
    asked, stored = _blocks(queries, "row_block", rows, SLICE), _blocks(vectors, "column_block", columns, BLOCK)
    norms = [blocks.agg(F.max("norm")).first()[0] or 0.0 for blocks in (asked, stored)]
    stored = stored.drop("slice", "norm").withColumn("row_block", F.explode(F.sequence(F.lit(0), F.lit(rows - 1))))
    asked = asked.drop("norm").withColumn("column_block", F.explode(F.sequence(F.lit(0), F.lit(columns - 1))))

    lowest = -int(norms[0] * norms[1]) - 2
    states = asked.where("column_block = 0").select(*_SLICE_KEYS, "ids").mapInArrow(_started(lowest), _STATES)
    bits = (-2 * lowest).bit_length()
    while bits:
        step = min(bits, BINS_LOG2)
        bits -= step
        counts = _compared(asked.join(states, _SLICE_KEYS), stored, _counted(k, bits, 1 << step), _COUNTS)
        states = states.groupBy(_SLICE_KEYS).cogroup(counts.groupBy(_SLICE_KEYS)).applyInArrow(_narrowed(k, bits, 1 << step), _STATES).checkpoint()
    found = _compared(asked.join(states, _SLICE_KEYS), stored, _chosen(k), _FOUND)
    best = Window.partitionBy(*_SLICE_KEYS, "place").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
