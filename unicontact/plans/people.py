"""The people behind all feed records, however their details were typed.

Records of one name belong together when they share an email address or a phone
number, directly or through other records.  Accents, letter case, outer spaces and
the punctuation of phone numbers don't count.  Records are joined to the details they
hold, never to each other, so a shared mailbox costs one link for each record.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.operators.components import connected_components
from unicontact.plans.inputs import staged_feeds
from unicontact.schemas import FEEDS
from unicontact.session import ensure_checkpointing


def without_accents(name: str | Column) -> Column:
    """Text canonically decomposed, without its combining marks."""

    # Defined here so that workers get it by value and need no import of this package.
    def stripped(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        from unicodedata import category, normalize

        def plain(text: str | None) -> str | None:
            if text is None or text.isascii():
                return text
            return "".join(c for c in normalize("NFD", text) if category(c) != "Mn")

        for batch in batches:
            yield batch.map(plain)

    return F.pandas_udf(stripped, "string")(name)


def name_key(name: str | Column) -> Column:
    """A name without accents, letter case and outer spaces."""
    return F.trim(F.lower(without_accents(name)))


def email_key(email: str | Column) -> Column:
    """An address without letter case and outer spaces; null if nothing is left."""
    email = F.trim(F.lower(email))
    return F.when(email != "", email)


def phone_key(phone: str | Column) -> Column:
    """The last ten digits before an extension; null if there are fewer."""
    digits = F.regexp_replace(F.substring_index(phone, "x", 1), "[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.right(digits, F.lit(10)))


def people(records: DataFrame) -> DataFrame:
    """One row per person from (feed, name, email_address, phone_number) records.

    Records of equal details are counted first.  A record without an email address and
    a phone number is a person of its own, repeated rows included.
    """
    ensure_checkpointing(records.sparkSession)
    keyed = records.select(
        name_key("name").alias("name"),
        email_key("email_address").alias("email"),
        phone_key("phone_number").alias("phone"),
        *[(F.col("feed") == feed).cast("long").alias(f"{feed}_rows") for feed in FEEDS],
    ).checkpoint()
    counts = [F.sum(f"{feed}_rows").alias(f"{feed}_rows") for feed in FEEDS]
    bare = F.col("email").isNull() & F.col("phone").isNull()
    details = keyed.where(~bare).groupBy("name", "email", "phone").agg(*counts)
    details = details.withColumn("record_id", F.monotonically_increasing_id()).checkpoint()
    shared = [
        details.where(F.col(key).isNotNull()).select("record_id", F.struct("name", F.lit(key).alias("kind"), F.col(key).alias("value")).alias("token"))
        for key in ("email", "phone")
    ]
    components = connected_components(details.select("record_id"), shared[0].union(shared[1]))
    held = lambda key: F.sort_array(F.collect_set(key)).alias(f"{key}s")
    joined = details.join(components, "record_id").groupBy("component").agg(F.first("name").alias("name"), held("email"), held("phone"), *counts)
    none = F.array().cast("array<string>")
    alone = keyed.where(bare).select("name", none.alias("emails"), none.alias("phones"), *[f"{feed}_rows" for feed in FEEDS])
    return joined.drop("component").unionByName(alone).select("name", "emails", "phones", "crm_rows", "acme_rows", "rapid_rows")


def resolve_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """People behind the loaded rows of all three feeds, with their details and rows per feed."""
    feeds = staged_feeds(spark, data_dir)
    records = [feeds[feed].select(F.lit(feed).alias("feed"), "name", "email_address", "phone_number") for feed in FEEDS]
    return people(reduce(DataFrame.unionByName, records))
