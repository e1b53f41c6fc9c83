"""Which landing files each published contact was built from.

Every loaded row carries its file and a number through deduplication and both links.
A contact stands for all linked rows of its name and phone number, so the rows behind
any of them are its sources.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.operators.dedupe import keep_latest
from unicontact.operators.link import link
from unicontact.operators.load import load_rows
from unicontact.plans import consolidate as C
from unicontact.plans.inputs import raw_feeds
from unicontact.schemas import CONTACT_DEFAULTS, FEEDS
from unicontact.session import ensure_checkpointing

KEY = ("name", "phone_number")


def contact_sources(raw: dict[str, DataFrame]) -> DataFrame:
    """(contact_id, feed, source_file, name, phone_number, rows) of the raw feeds' contacts.

    ``rows`` counts the distinct rows of a file behind a contact, however many links
    each took part in.  They are counted before the contacts are joined, so a contact
    that stands for very many rows costs the join one row a file.
    """
    sides = {}
    for feed in FEEDS:
        ensure_checkpointing(raw[feed].sparkSession)
        origin = F.struct("source_file", F.monotonically_increasing_id().alias("row")).alias(f"{feed}_row")
        rows = load_rows(raw[feed], feed, keep=("source_file",)).select("*", origin).drop("source_file").checkpoint()
        if feed == "rapid":
            rows = keep_latest(rows).checkpoint()
        sides[feed] = C.link_side(rows, feed, keep=(f"{feed}_row",))
    linked = link(sides["acme"], link(sides["rapid"], sides["crm"]).checkpoint()).checkpoint()
    contacts = C.number_contacts(C.merge_contacts(C.enrich_contacts(C.fill_contact_defaults(C.combined_contacts(linked)))))
    known = [F.coalesce(c, F.lit(CONTACT_DEFAULTS[c])).alias(c) for c in KEY]
    of_feed = [
        linked.where(F.col(f"{feed}_row").isNotNull()).select(*known, F.lit(feed).alias("feed"), f"{feed}_row.source_file", f"{feed}_row.row") for feed in FEEDS
    ]
    counted = reduce(DataFrame.unionByName, of_feed).groupBy(*KEY, "feed", "source_file").agg(F.count_distinct("row").alias("rows"))
    return counted.join(contacts.select("contact_id", *KEY), list(KEY)).select("contact_id", "feed", "source_file", *KEY, "rows")


def contact_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per contact and landing file that the contact was built from."""
    return contact_sources(raw_feeds(spark, data_dir))
