"""Company enrichment: copy one complete row's company attributes to its colleagues.

The donor of a company is chosen by an aggregate (the least row in canonical
order), which Spark pre-aggregates on the map side, so a very large employer
costs one row per partition before the shuffle.  The donors are joined back on
the company name with a left join: adaptive execution measures the donor table
at run time and broadcasts it only when it is below the broadcast threshold,
and splits a skewed company otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.schemas import ATTRIBUTE_SENTINELS, COMPANY_ATTRIBUTES, CONTACT_COLUMNS, SENTINEL


def canonical_order(columns=CONTACT_COLUMNS) -> list[Column]:
    """Each column ascending, text by code points, nulls first, false before true."""
    return [F.col(c).asc_nulls_first() for c in columns]


def is_complete(sentinels: dict = ATTRIBUTE_SENTINELS) -> Column:
    """True when none of the company attributes holds its sentinel."""
    cond = F.lit(True)
    for column, sentinel in sentinels.items():
        cond = cond & (F.col(column) != F.lit(sentinel))
    return cond


def complete_rows(df: DataFrame, sentinels: dict = ATTRIBUTE_SENTINELS) -> DataFrame:
    """Rows whose company attributes are all present: the candidate donors."""
    return df.where(is_complete(sentinels))


def company_donors(
    df: DataFrame,
    key: str = "company_name",
    attributes=COMPANY_ATTRIBUTES,
    order=CONTACT_COLUMNS,
    sentinel_key_has_donor: bool = True,
    sentinels: dict = ATTRIBUTE_SENTINELS,
) -> DataFrame:
    """One row per key with a complete row: the attributes of its first complete
    row in ``order``, all from that one row."""
    candidates = complete_rows(df, sentinels)
    if not sentinel_key_has_donor:
        candidates = candidates.where(F.col(key) != F.lit(SENTINEL))
    ordered = {c for c in order if isinstance(c, str)}
    donor = F.min(F.struct(*order, *[a for a in attributes if a not in ordered])).alias("__donor")
    return candidates.groupBy(key).agg(donor).select(key, *[F.col(f"__donor.{a}").alias(a) for a in attributes])


def enrich(
    df: DataFrame,
    donors: DataFrame,
    key: str = "company_name",
    attributes=COMPANY_ATTRIBUTES,
    fill_only: bool = False,
    sentinels: dict = ATTRIBUTE_SENTINELS,
) -> DataFrame:
    """Every row whose key has a donor takes the donor's attributes.

    By default the donor replaces all of them, valid values included; with
    ``fill_only`` it fills only the cells that hold a sentinel.  Rows without a
    donor are unchanged and the row count never changes.
    """
    d = donors.select(F.col(key).alias("__dkey"), *[F.col(a).alias(f"__d_{a}") for a in attributes])
    joined = df.join(d, df[key] == d["__dkey"], "left")
    has_donor = F.col("__dkey").isNotNull()
    columns = []
    for c in df.columns:
        if c not in attributes:
            columns.append(F.col(c))
        elif fill_only:
            missing = F.col(c) == F.lit(sentinels[c])
            columns.append(F.when(has_donor & missing, F.col(f"__d_{c}")).otherwise(F.col(c)).alias(c))
        else:
            columns.append(F.when(has_donor, F.col(f"__d_{c}")).otherwise(F.col(c)).alias(c))
    return joined.select(*columns)
