"""What the vendors changed between two full exports of their feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.operators.changes import row_changes
from unicontact.plans.inputs import landing_path
from unicontact.schemas import FEED_COLUMNS
from unicontact.sources.feeds import read_landing_table

#: Feeds that arrive as full exports, and all columns that these have.
EXPORTED = ("crm", "acme")
COLUMNS = tuple(dict.fromkeys(c for feed in EXPORTED for c in FEED_COLUMNS[feed]))

#: The same changes in SQL.
FEED_SNAPSHOT_CHANGES_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{feed}' AS feed, {', '.join(c if c in FEED_COLUMNS[feed] else f'CAST(NULL AS VARCHAR) AS {c}' for c in COLUMNS)}, CAST(sum(side) AS BIGINT) AS copies
FROM (SELECT *, 1 AS side FROM {feed}_feed UNION ALL BY NAME SELECT *, -1 AS side FROM {feed}_before)
GROUP BY {', '.join(FEED_COLUMNS[feed])} HAVING sum(side) <> 0"""
    for feed in EXPORTED
)


def feed_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that each vendor added to or removed from its export since the earlier one.

    ``copies`` is positive for added and negative for removed rows; an altered row appears
    as both.  The file that a row lies in does not matter.
    """

    def changes(feed: str) -> DataFrame:
        before, now = (read_landing_table(spark, landing_path(data_dir, f"{feed}_{part}"), feed).select(*FEED_COLUMNS[feed]) for part in ("before", "feed"))
        values = [F.col(c) if c in FEED_COLUMNS[feed] else F.lit(None).cast("string").alias(c) for c in COLUMNS]
        return row_changes(before, now).select(F.lit(feed).alias("feed"), *values, "copies")

    return reduce(DataFrame.unionByName, [changes(feed) for feed in EXPORTED])
