"""Keep-latest deduplication of the rapid feed, per (name, ip_address).

Rows are ranked by their date within their group.  As only the first rank stays, Spark
drops the older rows of a group in each partition before the shuffle, so a hot key such
as a shared proxy address sends no more than its latest rows.  The group's earliest
creation comes from all its rows; it is an aggregate, which Spark combines on the map
side, and is shuffled by the same key, so that joining it takes no other shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unicontact.functions.normalize import collation_key
from unicontact.schemas import SENTINEL

_GROUP_CREATED, _RANK = "__group_created", "__rank"


def _keyed(df: DataFrame, keys, collated: bool):
    """``df`` and the names of the columns by which its rows are grouped."""
    if not collated:
        return df, list(keys)
    names = [f"__k{i}" for i in range(len(keys))]
    return df.select("*", *[collation_key(k).alias(n) for k, n in zip(keys, names)]), names


def date_bounds(df: DataFrame, keys=("name", "ip_address"), created="created_at", updated="updated_at") -> DataFrame:
    """Earliest ``created`` and latest ``updated`` per key, ignoring nulls."""
    return df.groupBy(*keys).agg(F.min(created).alias(created), F.max(updated).alias(updated))


def keep_latest(
    df: DataFrame,
    keys=("name", "ip_address"),
    created: str = "created_at",
    updated: str = "updated_at",
    pass_through: bool = False,
    collated: bool = False,
) -> DataFrame:
    """Rows at their group's latest ``updated``, each given the group's earliest ``created``.

    Ties all stay and repeated rows stay repeated.  By default a null key or a
    null ``updated`` drops the row.  With ``pass_through``, rows with a null key,
    rows named by the sentinel and groups without any date are kept unchanged.
    With ``collated``, keys are compared ignoring case and trailing spaces; kept
    rows keep their own text.
    """
    columns = df.columns
    keyed, names = _keyed(df, keys, collated)
    untouched = reduce(lambda a, b: a | b, [F.col(n).isNull() for n in names])
    if pass_through:
        untouched = untouched | (F.col(keys[0]) == F.lit(SENTINEL))
    grouped = keyed.where(~untouched)
    group_created = grouped.groupBy(*names).agg(F.min(created).alias(_GROUP_CREATED))
    # Missing dates rank last, so a group without any date keeps all its rows.
    dated = grouped if pass_through else grouped.where(F.col(updated).isNotNull())
    latest = dated.withColumn(_RANK, F.rank().over(Window.partitionBy(*names).orderBy(F.col(updated).desc_nulls_last()))).where(F.col(_RANK) == 1)
    earliest = F.when(F.col(updated).isNotNull(), F.col(_GROUP_CREATED)).otherwise(F.col(created)).alias(created)
    kept = latest.join(group_created, names).select(*[earliest if c == created else F.col(c) for c in columns])
    return kept.unionByName(keyed.where(untouched).select(*columns)) if pass_through else kept
