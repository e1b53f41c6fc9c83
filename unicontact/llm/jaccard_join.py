"""Groups of documents whose sets of word n-grams have a Jaccard similarity of ``percent`` or more.

The overlaps are entries of the product of the document by n-gram incidence matrix
with its transpose.  Only blocks that can hold a link are multiplied:

* Equal sets count as one document.
* Sets that reach the similarity share an n-gram among the first few of each, by any
  order that is the same for all; rarest first leaves very few that are shared.  How
  many come first follows from the set's size.
* Connected through such n-grams, candidates form cells.  Each cell is multiplied in
  blocks of n-grams.  Overlaps add up, and a document is dropped from the block as
  soon as what is left of it cannot lift any pair over the bound set by their sizes.

No link is lost and no pair is written out: cells report forests of links.  A
document with fewer words than an n-gram has one shingle, its whole sequence; one
without words has none, links with nothing and is a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.llm.counted_keys import ask, kept_batches, restored, totals_at
from unicontact.llm.tiles import forest, tiled
from unicontact.llm.words import mix, runs_of, texts_of, windows_of, words_of
from unicontact.operators.components import components_of_links

#: Bits of an n-gram's hash, its flag included.
_BITS = 48
#: N-grams multiplied at once.
_COLUMNS = 2048


def shingle_sets(rows: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Flagged keys of each text's distinct n-grams, text after text, and how many each has."""
    words = words_of(texts_of(rows["text"]), lower=True)
    starts = np.cumsum(words.counts) - words.counts
    hashes, whole = windows_of(words, size)
    texts = np.repeat(np.arange(len(words.counts)), words.counts)
    found, owners = [hashes[whole]], [texts[whole]]
    for less in range(1, size):
        short = np.flatnonzero(words.counts == less)
        found.append(windows_of(words, less)[0][starts[short]] if len(short) else np.zeros(0, np.uint64))
        owners.append(short)
    keys, owners = np.concatenate(found) >> np.uint64(64 - _BITS + 1), np.concatenate(owners)
    parts, counts = [np.zeros(0, np.uint64)], np.zeros(len(words.counts), np.int64)
    for first in range(0, len(counts), 1 << 16):
        some = (owners >= first) & (owners < first + (1 << 16)) if len(counts) > 1 << 16 else slice(None)
        joined = np.sort(((owners[some] - first).astype(np.uint64) << np.uint64(_BITS - 1)) | keys[some])
        joined = joined[runs_of(joined)]
        counts[first : first + (1 << 16)] = np.bincount((joined >> np.uint64(_BITS - 1)).astype(np.int64), minlength=min(1 << 16, len(counts) - first))
        parts.append(joined & np.uint64((1 << (_BITS - 1)) - 1))
    return (np.concatenate(parts) << np.uint64(1)) | np.uint64(1), counts


def _described(size: int, percent: int, key: tuple, batch: pa.Table, answers: pa.Table) -> pa.Table:
    """Size and hash of every document's set; once for each set that could be linked, its members and shared first n-grams."""
    rows = restored(batch["rows"][0].as_py())
    flagged, counts = shingle_sets(rows, size)
    held = totals_at(flagged, answers, 0)
    keys = flagged >> np.uint64(1)
    texts = np.repeat(np.arange(len(counts)), counts)
    bounds = np.append(0, np.cumsum(counts))
    sums = np.append(np.uint64(0), np.cumsum(mix(flagged)))
    hashes = mix(sums[bounds[1:]] - sums[bounds[:-1]] + counts.astype(np.uint64)).view(np.int64)
    order = np.lexsort((keys, held, texts))
    early = np.arange(len(keys)) - np.repeat(bounds[:-1], counts) <= np.repeat(counts - -(-percent * counts // 100), counts)
    shared = early & (held[order] > 1)
    many = np.bincount(texts[shared], minlength=len(counts))
    firsts = np.split(keys[order][shared].view(np.int64), np.cumsum(many)[:-1]) if len(counts) else []
    members, columns, seen = [], [], set()
    for k in range(len(counts)):
        new = many[k] > 0 and hashes[k] not in seen
        seen.add(hashes[k])
        members.append(keys[bounds[k] : bounds[k + 1]].view(np.uint8).reshape(-1, 8)[:, :6].tobytes() if new else None)
        columns.append(firsts[k] if new else None)
    return pa.table({
        "batch": pa.array([key[0].as_py()] * len(rows), pa.int64()), "place": pa.array(np.arange(len(rows)), pa.int32()),
        "doc_id": rows["doc_id"], "n_shingles": pa.array(counts), "set_hash": pa.array(hashes, mask=counts == 0),
        "members": pa.array(members, pa.binary()), "firsts": pa.array(columns, pa.list_(pa.int64())),
    })


def similar(rows: list[np.ndarray], columns: list[np.ndarray], percent: int) -> np.ndarray:
    """Which sets of ``rows`` reach the similarity with which sets of ``columns``."""
    many, other = (np.array([len(x) for x in side]) for side in (rows, columns))
    need = -(-percent * (many[:, None] + other[None, :]) // (100 + percent))
    overlap = np.zeros(need.shape, np.float32)
    keys = np.concatenate(rows + columns)
    order = np.argsort(keys)
    starts = runs_of(keys[order])
    column = np.empty(len(keys), np.int64)
    column[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    sides = []
    for sets, own in ((many, column[: many.sum()]), (other, column[many.sum() :])):
        sides.append([np.repeat(np.arange(len(sets)), sets), own])
    both = np.intersect1d(sides[0][1], sides[1][1])
    place = np.full(len(starts), -1)
    place[both] = np.arange(len(both))
    for side in sides:
        side[1] = place[side[1]]
        known = side[1] >= 0
        order = np.argsort(side[1][known], kind="stable")
        side[0], side[1] = side[0][known][order], side[1][known][order]
    left = [np.bincount(side[0], minlength=n) for side, n in zip(sides, need.shape)]
    alive = [np.arange(n) for n in need.shape]
    for first in range(0, len(both), _COLUMNS):
        possible = overlap[np.ix_(*alive)] + np.minimum(left[0][alive[0]][:, None], left[1][alive[1]][None, :]) >= need[np.ix_(*alive)]
        alive = [alive[0][possible.any(1)], alive[1][possible.any(0)]]
        if not len(alive[0]):
            break
        blocks = []
        for k, side in enumerate(sides):
            own = slice(*np.searchsorted(side[1], [first, first + _COLUMNS]))
            block = np.zeros((need.shape[k], min(_COLUMNS, len(both) - first)), np.float32)
            block[side[0][own], side[1][own] - first] = 1
            left[k] = left[k] - block.sum(1).astype(np.int64)
            blocks.append(block[alive[k]])
        overlap[np.ix_(*alive)] += blocks[0] @ blocks[1].T
    return overlap >= need


def _linked(percent: int, key: tuple, table: pa.Table) -> pa.Table:
    hashes, blocks = np.asarray(table["set_hash"]), np.asarray(table["block"])
    sets = []
    for data in table["members"].to_pylist():
        wide = np.zeros((len(data) // 6, 8), np.uint8)
        wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
        sets.append(wide.view(np.uint64).ravel())
    rows, columns = (np.flatnonzero(blocks == k.as_py()) for k in key[1:3])
    links = similar([sets[k] for k in rows], [sets[k] for k in columns], percent)
    if key[1] == key[2]:
        np.fill_diagonal(links, False)
    nodes, partners = forest(links, hashes[rows], hashes[columns])
    return pa.table({"node": nodes, "partner": partners})


def _rooted(batches: DataFrame, size: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """(batch, place, doc_id, n_shingles) of the documents with words, and ``root``, equal within a group; the same of those without words."""
    held = ask(batches, lambda rows: [shingle_sets(rows, size)[0]], [_BITS])
    described = (
        batches.groupBy("batch").cogroup(held.groupBy("batch"))
        .applyInArrow(
            lambda key, batch, answers: _described(size, percent, key, batch, answers),
            "batch long, place int, doc_id long, n_shingles long, set_hash long, members binary, firsts array<long>",
        ).checkpoint()
    )
    firsts = described.where("firsts is not null").select(F.explode("firsts").alias("shingle"), "set_hash").distinct()
    centres = firsts.groupBy("shingle").agg(F.min("set_hash").alias("centre"), F.max("set_hash").alias("other")).where("centre < other")
    near = components_of_links(firsts.join(centres, "shingle").select("set_hash", "centre"))
    cells = near.toDF("set_hash", "cell").union(near.select("component", "component").distinct())
    sets = described.where("members is not null").groupBy("set_hash").agg(F.first("members").alias("members"))
    members = sets.join(cells, "set_hash").withColumn("weight", F.greatest(F.lit(1), F.octet_length("members") / 12_000))
    links = tiled(members, "cell", "set_hash", "weight").select("cell", "row_block", "column_block", "block", "set_hash", "members")
    found = links.groupBy("cell", "row_block", "column_block").applyInArrow(lambda key, table: _linked(percent, key, table), "node long, partner long")
    roots = components_of_links(found).toDF("set_hash", "root")
    own = ["batch", "place", "doc_id", "n_shingles"]
    rooted = described.where("n_shingles > 0").select(*own, "set_hash").join(roots, "set_hash", "left").select(*own, F.coalesce("root", "set_hash").alias("root"))
    return rooted, described.where("n_shingles = 0").select(own)


def group_similar(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    ``component_id`` is the least doc_id reachable over links, the document's own
    included, and null where no document of the group has a doc_id.
    """
    rooted, alone = _rooted(kept_batches(documents.select("doc_id", "text")), size, percent)
    least = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    alone = alone.select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return rooted.join(least, "root").select("doc_id", "n_shingles", "component_id").union(alone)


def one_of_each_group(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """The first document of each group by doc_id, with all its columns.

    Rows are told apart by where they are stored, so repeated rows leave one and texts
    that share a doc_id are judged one by one.  Documents without a doc_id come last.
    Of texts without words, one stays for each doc_id, and all that have none.
    """
    batches = kept_batches(documents)
    rooted, alone = _rooted(batches, size, percent)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "batch", "place")).alias("first")
    unnamed = F.when(F.col("doc_id").isNull(), F.struct("batch", "place"))
    firsts = rooted.groupBy("root").agg(first).select("first.batch", "first.place")
    firsts = firsts.union(alone.groupBy("doc_id", unnamed).agg(first).select("first.batch", "first.place"))

    def chosen(batch: pa.Table, places: pa.Table) -> pa.Table:
        rows = restored(batch["rows"][0].as_py())
        stays = np.zeros(len(rows), bool)
        if len(places):
            stays[np.asarray(places["place"])] = True
        return pa.Table.from_batches([rows.filter(pa.array(stays))])

    return batches.groupBy("batch").cogroup(firsts.groupBy("batch")).applyInArrow(chosen, documents.schema)
