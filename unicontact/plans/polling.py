"""Polling the landing folder into the poll log.

One poll sees every file once and is appended to the log in the log's own form, so
that versions, changes and refreshes follow from the log alone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.plans.versions import observed_versions
from unicontact.schemas import FEEDS
from unicontact.session import ensure_checkpointing
from unicontact.sources.landing import observe_folder
from unicontact.sources.tables import Warehouse
from unicontact.streaming.change_events import POLL_SCHEMA

POLL_LOG = "poll_log"


def poll(warehouse: Warehouse, folder: str, places: dict[str, str] | None = None) -> DataFrame:
    """Poll ``folder`` once and append what is seen to the warehouse's poll log.

    ``places`` maps each feed to its folder within ``folder`` (``landing/<feed>`` by
    default); other files are ignored.  Returns the appended rows with ``change``: 'new'
    where the log had no version of the file, 'modified' where it had another, else
    'same'.  Times of files count in whole seconds.  Polls must not overlap.
    """
    spark = warehouse.spark
    ensure_checkpointing(spark)
    warehouse.ensure_table(POLL_LOG, POLL_SCHEMA)
    log = warehouse.table(POLL_LOG)
    last_id, last_poll, now = log.agg(F.max("obs_id"), F.max("poll_at"), F.current_timestamp().cast("timestamp_ntz")).first()
    if last_poll is not None:
        now = max(now, last_poll + datetime.timedelta(seconds=1))
    seconds = lambda time: F.date_trunc("second", time).cast("timestamp_ntz")
    places = places or {feed: f"landing/{feed}" for feed in FEEDS}
    path = F.substring("path", len(warehouse.qualified_path(folder)) + 2, 1 << 30)
    feed = F.coalesce(*[F.when(path.startswith(f"{place}/"), feed) for feed, place in places.items()])
    seen = observe_folder(spark, folder, feed, now).where("feed is not null").select(
        (F.monotonically_increasing_id() + (0 if last_id is None else last_id + 1)).alias("obs_id"),
        "poll_at", "feed", path.alias("path"), seconds("modified_at").alias("modified_at"), "size_bytes",
    )
    known = observed_versions(log).select("path", seconds("version").alias("version"))
    change = F.when(F.col("version").isNull(), "new").when(F.col("version") != F.col("modified_at"), "modified").otherwise("same")
    polled = seen.join(known, "path", "left").select(*POLL_SCHEMA.names, change.alias("change")).checkpoint()
    warehouse.append_table(POLL_LOG, polled, POLL_SCHEMA)
    return polled
