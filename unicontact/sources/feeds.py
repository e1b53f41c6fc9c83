"""Scans of the landing data: a feed is text in, with its declared columns bound by name."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.schemas import FEED_COLUMNS, LANDING_EXTRAS

#: Columns of a CSV feed file that are read at most.
WIDEST = 64


def _bind(df: DataFrame, feed: str) -> DataFrame:
    missing = [c for c in FEED_COLUMNS[feed] if c not in df.columns]
    if missing:
        raise ValueError(f"{feed} feed lacks declared columns {missing}")
    columns = [F.col(c).cast("string").alias(c) for c in FEED_COLUMNS[feed]]
    columns += [F.col(c) for c in LANDING_EXTRAS[feed] if c in df.columns]
    return df.select(*columns)


def read_landing_table(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """A landing table kept as Parquet: declared columns as text, plus source_file
    (and received_at for rapid)."""
    return _bind(spark.read.parquet(path), feed)


def read_feed_csv(spark: SparkSession, path: str, feed: str) -> DataFrame:
    """CSV feed files with a header row, every column read as text.

    Columns are found by each file's own header, so files may order them freely and
    hold others (``WIDEST`` in all).  Quoted fields may hold commas, doubled quotes and
    line breaks.  The file a row came from becomes ``source_file`` when the files do not
    carry one; a ``received_at`` that is missing or no timestamp is null.

    Every file is read once: a file is never split, so its header comes first in the task
    that reads it, and the rows behind it are bound as they pass.
    """
    declared, extras = FEED_COLUMNS[feed], LANDING_EXTRAS[feed]
    rows = (
        spark.read.schema(", ".join(f"_c{k} string" for k in range(WIDEST)))
        .option("header", False)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
        .select("*", F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))).alias("file"))
    )

    def bound(arrived: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, header = None, []
        for batch in arrived:
            ends = pa.compute.run_end_encode(batch["file"])
            start = 0
            for end, name in zip(ends.run_ends.to_pylist(), ends.values.to_pylist()):
                if name != file:
                    file, header = name, [batch.column(k)[start].as_py() for k in range(WIDEST)]
                    if missing := [c for c in declared if c not in header]:
                        raise ValueError(f"{feed} feed file {file} lacks declared columns {missing}")
                    start += 1
                part = batch.slice(start, end - start)
                column = lambda c: part.column(header.index(c)) if c in header else part["file"] if c == "source_file" else pa.nulls(len(part), pa.string())
                yield pa.RecordBatch.from_arrays([column(c) for c in (*declared, *extras)], [*declared, *extras])
                start = end

    found = rows.mapInArrow(bound, ", ".join(f"{c} string" for c in (*declared, *extras)))
    return found.withColumn("received_at", F.col("received_at").try_cast("timestamp_ntz")) if "received_at" in extras else found
