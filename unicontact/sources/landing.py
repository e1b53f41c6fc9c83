"""Observing a landing folder: one poll is a scan of file metadata only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def observe_folder(spark: SparkSession, folder: str, feed: str | Column, poll_at=None) -> DataFrame:
    """One poll of ``folder``: (obs_id, poll_at, feed, path, modified_at, size_bytes) per file.

    ``feed`` is the feed of all files or an expression over their ``path``.

    The ``binaryFile`` source lists the files and, since the content column is
    not selected, never reads them.  ``obs_id`` follows from the poll's time and the
    path, so a repeated write of one poll repeats it.  Rows have the shape of the poll log, so
    ``plans.versions`` can find changes across polls.  The session caches
    file listings, so the folder's listing is refreshed first; the result is
    lazy, so write it to the poll log (an action) when the poll is taken.
    """
    spark.catalog.refreshByPath(folder)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    when = F.lit(poll_at).cast("timestamp_ntz") if poll_at is not None else F.current_timestamp().cast("timestamp_ntz")
    return files.select(
        F.xxhash64(when, F.lit(feed), "path").alias("obs_id"),
        when.alias("poll_at"),
        F.lit(feed).alias("feed"),
        F.col("path"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
