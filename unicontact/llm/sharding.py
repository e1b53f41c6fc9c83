"""Shards of near-equal size through a fixed set of virtual slots.

A record's slot is a hash of its id and never changes.  A small map says which shard
holds each slot; it is stored in versions, and a later run edits the newest one by moving
as few slots as even sizes need, so most records stay where they are.  The map has one row
for a slot, however many records there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

SLOTS = 4096
#: By how much of the mean shard sizes may differ before an earlier map is edited.
SLACK = 0.001
_MAP = "slot int, shard int, version int"


def slot_of(key: Column | str, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def first_map(shards: int, slots: int = SLOTS) -> np.ndarray:
    """The shard of each slot before any size is known."""
    return np.arange(slots) % shards


def rebalanced(shard_of: np.ndarray, sizes: np.ndarray, shards: int, slack: float = 0.0) -> np.ndarray:
    """An edited copy of the map: slots move or trade places between the fullest and
    the emptiest shard as long as that brings the two closer together and they differ
    by more than ``slack`` of the mean.  Slots of shards that are no longer there go to
    the emptiest ones first."""
    shard_of = shard_of.copy()
    closed = np.flatnonzero(shard_of >= shards)
    staying = shard_of < shards
    totals = np.bincount(shard_of[staying], sizes[staying], shards)
    for slot in closed[np.argsort(-sizes[closed], kind="stable")]:
        shard_of[slot] = totals.argmin()
        totals[shard_of[slot]] += sizes[slot]
    while True:
        full, empty = int(totals.argmax()), int(totals.argmin())
        gap = totals[full] - totals[empty]
        if gap <= slack * totals.mean():
            return shard_of
        ours, theirs = np.flatnonzero(shard_of == full), np.flatnonzero(shard_of == empty)
        # What would go over, with nothing or one slot coming back.
        net = sizes[ours][:, None] - np.append(0, sizes[theirs])[None, :]
        miss = np.abs(net - gap / 2)
        if not miss.size or miss.min() >= gap / 2:
            return shard_of
        give, take = np.unravel_index(miss.argmin(), miss.shape)
        totals[full] -= net[give, take]
        totals[empty] += net[give, take]
        shard_of[ours[give]] = empty
        if take:
            shard_of[theirs[take - 1]] = full


def store_map(spark: SparkSession, folder: str, shard_of: np.ndarray, version: int) -> None:
    """Add one version of the map; earlier versions stay readable."""
    rows = pd.DataFrame({"slot": np.arange(len(shard_of)), "shard": shard_of, "version": version}).astype(np.int32)
    spark.createDataFrame(rows, _MAP).coalesce(1).write.mode("append").partitionBy("version").parquet(folder)


def stored_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    """(slot, shard) of one version."""
    return spark.read.schema(_MAP).parquet(folder).where(F.col("version") == version).select("slot", "shard")


def newest_version(spark: SparkSession, folder: str) -> int | None:
    """The number of the newest map in a folder; none if it holds no map or does not exist."""
    spark.createDataFrame([], _MAP).write.mode("append").partitionBy("version").parquet(folder)
    return spark.read.schema(_MAP).parquet(folder).agg(F.max("version")).first()[0]


def sized_documents(documents: DataFrame) -> DataFrame:
    """(doc_id, size, text_crc32, slot); the size is the text's UTF-8 bytes (null: none) plus 8."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), slot_of("doc_id").alias("slot"))


def shard_documents(documents: DataFrame, folder: str, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, slot, shard, place) of every document.

    ``place`` numbers a shard's documents from 0 without gaps.  The newest map in
    ``folder`` is rebalanced by the slots' bytes and, if that changes it, stored as the
    next version, which the result follows; ``shards`` may differ from the last run.  A
    new folder starts with an even deal of slots.  Repeated rows and rows without an id
    are placed like any other.  An empty table gives an empty result.
    """
    spark = documents.sparkSession
    sized = sized_documents(documents).checkpoint()
    loads = sized.groupBy("slot").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("many")).toPandas()
    sizes, many = np.zeros(SLOTS), np.zeros(SLOTS, np.int64)
    sizes[loads["slot"]], many[loads["slot"]] = loads["size"], loads["many"]
    version = newest_version(spark, folder)
    if version is None:
        version, slack, start = 0, 0.0, first_map(shards)
        store_map(spark, folder, start, version)
    else:
        slack, start = SLACK, stored_map(spark, folder, version).orderBy("slot").toPandas()["shard"].to_numpy()
    edited = rebalanced(start, sizes, shards, slack)
    if (edited != start).any():
        version += 1
        store_map(spark, folder, edited, version)
    counted = spark.createDataFrame(pd.DataFrame({"slot": np.arange(SLOTS, dtype=np.int32), "many": many}))
    before = F.coalesce(F.sum("many").over(W.partitionBy("shard").orderBy("slot").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    placed = stored_map(spark, folder, version).join(counted, "slot").select("slot", "shard", before.alias("before"))
    numbered = sized.withColumn("within", F.row_number().over(W.partitionBy("slot").orderBy("doc_id")) - 1)
    return numbered.join(F.broadcast(placed), "slot").select("doc_id", "size", "text_crc32", "slot", "shard", (F.col("before") + F.col("within")).cast("long").alias("place"))
