"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """A document's fold from 0 to ``folds`` - 1: CRC-32 of its id as text, modulo ``folds``."""
    return (F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds).cast("int")


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label) of at most ``rows`` labelled documents, chosen by a hash of their ids.

    Only ids and labels are sorted and sent around; their size is bounded by
    ``rows``, so the texts never leave their partitions.  Rows without an id or
    with another label than 0 or 1 are not used.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def in_pieces(rows: pa.RecordBatch, most: int = 500) -> Iterator[pa.RecordBatch]:
    """A few rows at a time, so that what Spark holds outside its heap for one message stays small."""
    return (rows.slice(start, most) for start in range(0, len(rows), most))
