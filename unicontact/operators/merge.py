"""Merge of contact rows that share a name and a phone number.

One whole row survives per key: the most recent by the chosen date rule, the
last in canonical order on a tie.  It is an aggregate (the greatest struct of the
date and the row), combined on the map side before the shuffle, so even a key
holding a large share of the rows (the sentinel pair) reaches the final stage as
one partial row per partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.functions.normalize import text_recency
from unicontact.schemas import CONTACT_COLUMNS, SENTINEL


def recency_key(updated: str = "updated_at", rule: str = "text") -> Column:
    """'text' compares dates as MM/DD/YY text; 'date' chronologically. Null is lowest."""
    if rule == "text":
        return text_recency(updated)
    if rule == "date":
        return F.col(updated)
    raise ValueError(f"unknown recency rule {rule!r}")


def merge_records(
    df: DataFrame,
    keys=("name", "phone_number"),
    recency: str = "text",
    order=CONTACT_COLUMNS,
    earliest_created: bool = False,
    pass_through_sentinels: bool = False,
    created: str = "created_at",
    updated: str = "updated_at",
) -> DataFrame:
    """One row per key: the survivor whole, no value filled from the others.

    With ``earliest_created`` the survivor's ``created`` becomes the group's least
    non-null one.  With ``pass_through_sentinels`` rows whose key holds the
    sentinel are not merged and pass through as they are.
    """
    columns = df.columns
    if pass_through_sentinels:
        sentinel_key = F.lit(False)
        for k in keys:
            sentinel_key = sentinel_key | (F.col(k) == F.lit(SENTINEL))
        passed = df.where(sentinel_key)
        df = df.where(~sentinel_key)
    # The keys are equal within a group, so the ranked rows go without them.
    rest = [c for c in (*order, *[c for c in columns if c not in order]) if c not in keys]
    ranked = F.struct(recency_key(updated, recency).alias("__recency"), *rest)
    survivor = F.max(ranked).alias("__s")
    aggregates = [survivor]
    if earliest_created:
        aggregates.append(F.min(created).alias("__created"))
    merged = df.groupBy(*keys).agg(*aggregates)
    out = merged.select(
        *[
            F.col("__created").alias(c) if (earliest_created and c == created) else F.col(c) if c in keys else F.col(f"__s.{c}").alias(c)
            for c in columns
        ]
    )
    if pass_through_sentinels:
        out = out.unionByName(passed)
    return out


def latest_update_text(df: DataFrame, keys=("name", "phone_number"), updated: str = "updated_at") -> DataFrame:
    """Per key, the greatest update written as MM/DD/YY text; a missing date is '//A/A'."""
    return df.groupBy(*keys).agg(F.max(text_recency(updated)).alias("latest_update"))


def earliest_creation(df: DataFrame, keys=("name", "phone_number"), created: str = "created_at") -> DataFrame:
    """Per key, the least non-null creation date."""
    return df.groupBy(*keys).agg(F.min(created).alias("earliest_created_at"))
