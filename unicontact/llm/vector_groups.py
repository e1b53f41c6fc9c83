"""Near-duplicate vectors of one label, found by a forest of random-projection trees.

Each tree splits the space again and again at the median along a random direction.
Vectors close to a split go to both sides, so that a close pair is seldom parted, and
pairs parted in one tree meet in another.  Vectors that share a leaf are compared
exactly, in double precision; links are joined into components.

The splits are fitted on a bounded sample; every vector is sent down every tree.
Equal vectors of one label are compared once and counted as often as they occur.  A
pair is counted in the first leaf that both share, so pairs are never written out.

Vectors that are null, empty or zero, or hold null or non-finite values, and vectors
without a label, link with nothing and are groups of their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.llm.tiles import forest, tiled
from unicontact.operators.components import components_of_links
from unicontact.session import ensure_checkpointing

#: Vectors that the splits are fitted on at most, and vectors wanted in a leaf.
SAMPLE = 20_000
LEAF = 300
TREES = 6


class Tree(NamedTuple):
    """One direction for each level; for each node (children of k: 2k+1, 2k+2) a threshold, or NaN for a leaf."""

    directions: np.ndarray
    thresholds: dict[int, float]


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, leaf: float, trees: int = TREES, seed: int = 5) -> list[Tree]:
    """Trees whose leaves hold ``leaf`` vectors of the sample or fewer."""
    rng = np.random.default_rng(seed)
    levels = max(0, int(np.ceil(np.log2(max(1, len(sample)) / leaf))))
    grown = []
    for _ in range(trees):
        directions = unit(rng.normal(size=(levels, sample.shape[1]))) if levels else np.zeros((0, sample.shape[1]))
        heights, thresholds, nodes = sample @ directions.T, {}, [(0, 0, np.arange(len(sample)))]
        while nodes:
            node, level, own = nodes.pop()
            if level == levels or len(own) <= leaf:
                continue
            middle = float(np.median(heights[own, level]))
            upper = heights[own, level] > middle
            if upper.any():
                thresholds[node] = middle
                nodes += [(2 * node + 1, level + 1, own[~upper]), (2 * node + 2, level + 1, own[upper])]
        grown.append(Tree(directions, thresholds))
    return grown


def leaves_of(vectors: np.ndarray, trees: list[Tree], margin: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, leaf) of all leaves that each vector reaches; leaves are numbered over all trees."""
    rows, leaves = [], []
    for number, tree in enumerate(trees):
        heights, nodes = vectors @ tree.directions.T, [(0, 0, np.arange(len(vectors)))]
        while nodes:
            node, level, own = nodes.pop()
            if not len(own):
                continue
            if node in tree.thresholds:
                above = heights[own, level] - tree.thresholds[node]
                nodes += [(2 * node + 1, level + 1, own[above <= margin]), (2 * node + 2, level + 1, own[above > -margin])]
            else:
                rows.append(own)
                leaves.append(np.full(len(own), node * len(trees) + number))
    return np.concatenate([np.zeros(0, np.int64), *rows]), np.concatenate([np.zeros(0, np.int64), *leaves])


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten(), np.float64).reshape(len(column), -1)


def _compared(least: float, key: tuple, table: pa.Table) -> pa.Table:
    """Links of a tile: for each linked vector how many it gained here, and one it is connected with."""
    leaf, *blocks = (k.as_py() for k in key)
    ids, labels, copies, block = (np.asarray(table[c]) for c in ("node", "label", "copies", "block"))
    vectors = unit(_matrix(table["embedding"]))
    rows, columns = (np.flatnonzero(block == k) for k in blocks)
    links = (vectors[rows] @ vectors[columns].T >= least) & (labels[rows][:, None] == labels[columns][None, :])
    if blocks[0] == blocks[1]:
        np.fill_diagonal(links, False)
    # Pairs that share an earlier leaf are counted there.
    reached = table["leaves"].combine_chunks()
    owner, earlier = np.repeat(np.arange(len(ids)), np.diff(np.asarray(reached.offsets))), np.asarray(reached.flatten())
    owner, earlier = owner[earlier < leaf], np.unique(earlier[earlier < leaf], return_inverse=True)[1]
    holds = np.zeros((len(ids), int(earlier.max(initial=-1)) + 1), np.float32)
    holds[owner, earlier] = 1
    new = links & (holds[rows] @ holds[columns].T == 0)
    gained = np.zeros(len(ids), np.int64)
    gained[rows] += new @ copies[columns]
    if blocks[0] != blocks[1]:
        gained[columns] += copies[rows] @ new
    nodes, partners = forest(links, ids[rows], ids[columns])
    gains = dict(zip(ids.tolist(), gained.tolist()))
    return pa.table({"node": nodes, "partner": partners, "gained": pa.array([int(gains[n]) for n in nodes.tolist()], pa.int64())})


def group_vectors(embeddings: DataFrame, least: float = 0.98, sample: int = SAMPLE, trees: int = TREES) -> DataFrame:
    """(vec_id, n_links, component_id) of every vector.

    ``n_links`` counts the vectors linked directly, ``component_id`` is the least
    vec_id reachable over links, the vector's own included.  Close pairs parted in
    every tree are missed; the tests measure how few they are.
    """
    ensure_checkpointing(embeddings.sparkSession)
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = F.coalesce(F.col("label").isNotNull() & finite & F.exists(values, lambda x: x != 0), F.lit(False))
    same = F.when(sound, F.concat_ws(":", F.xxhash64("label", "embedding"), F.xxhash64(F.lit(1), "embedding", "label"), F.size("embedding")))
    named = embeddings.select("vec_id", "label", "embedding", same.alias("same"))
    distinct = (
        named.where("same is not null").groupBy("same")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("embedding").alias("embedding"))
        .withColumn("width", F.size("embedding")).checkpoint()
    )
    found = None
    for width, many in sorted(tuple(r) for r in distinct.groupBy("width").count().collect()):
        own = distinct.where(F.col("width") == width)
        fitted = unit(_matrix(own.orderBy(F.xxhash64("node")).limit(sample).select("embedding").toArrow()["embedding"]))
        planted = grow_forest(fitted, max(4.0, LEAF * len(fitted) / many), trees)
        margin = float(np.sqrt((2 - 2 * least) / width))

        def routed(arrived: Iterator[pa.RecordBatch], planted=planted, margin=margin) -> Iterator[pa.RecordBatch]:
            for batch in arrived:
                rows, leaves = leaves_of(unit(_matrix(batch["embedding"])), planted, margin)
                order = np.argsort(rows, kind="stable")
                reached = np.split(leaves[order], np.cumsum(np.bincount(rows, minlength=len(batch)))[:-1]) if len(batch) else []
                yield batch.append_column("leaves", pa.array(reached, pa.list_(pa.int64())))

        columns = own.select("node", "label", "copies", "embedding")
        kinds = ", ".join(f"{n} {t}" for n, t in columns.dtypes)
        placed = columns.mapInArrow(routed, f"{kinds}, leaves array<long>").withColumn("leaf", F.explode("leaves"))
        links = tiled(placed, "leaf", "node").groupBy("leaf", "row_block", "column_block").applyInArrow(lambda key, table: _compared(least, key, table), "node long, partner long, gained long")
        found = links if found is None else found.union(links)
    if found is None:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = found.checkpoint()
    gains = found.groupBy("node").agg(F.sum("gained").alias("gained"))
    roots = components_of_links(found.select("node", "partner"))
    summed = distinct.select("same", "node", "copies").join(gains, "node", "left").join(roots, "node", "left").select(
        "same", (F.col("copies") - 1 + F.coalesce("gained", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")
    )
    return named.select("vec_id", "same").join(summed, "same", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    )
