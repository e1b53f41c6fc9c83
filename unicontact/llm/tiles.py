"""Comparison of all members of groups in tasks of bounded size.

A group that is too large for one task is cut into blocks, and every pair of blocks
becomes a tile of its own.  A tile reports its links as a forest, one row for a
linked member, however many pairs are linked.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Members of a block.
BLOCK = 1500


def tiled(members: DataFrame, group: str, key: str, weight: str | None = None, block: int = BLOCK) -> DataFrame:
    """``members`` with the tile (``row_block``, ``column_block``) and their own ``block``.

    Group by ``group`` and the two tile columns to compare; the tiles of one group are
    dealt over all tasks.  ``weight`` counts a member as several where it takes more memory.
    """
    sizes = members.groupBy(group).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("__size"))
    large = sizes.where(F.col("__size") > block).select(group, F.ceil(F.col("__size") / block).cast("int").alias("__blocks"))
    blocks = F.coalesce("__blocks", F.lit(1))
    own = members.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64(key), blocks).cast("int"))
    return (
        own.withColumn("__other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("row_block", F.least("block", "__other")).withColumn("column_block", F.greatest("block", "__other"))
        .drop("__other", "__blocks").repartition(group, "row_block", "column_block")
    )


def forest(links: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members with a link and, for each, one member that it is connected with.

    ``links`` says which row is linked with which column; ``rows`` and ``columns`` are
    the members' ids.  All members connected in the tile get the same partner.
    """
    ids, places = np.unique(np.concatenate([rows, columns]), return_inverse=True)
    at_rows, at_columns = places[: len(rows)], places[len(rows) :]
    some_rows, some_columns = links.any(1), links.any(0)
    at_rows, at_columns, links = at_rows[some_rows], at_columns[some_columns], links[some_rows][:, some_columns]
    least = np.arange(len(ids))
    while links.size:
        before = least.copy()
        np.minimum.at(least, at_rows, np.where(links, least[at_columns][None, :], len(ids)).min(1))
        np.minimum.at(least, at_columns, np.where(links, least[at_rows][:, None], len(ids)).min(0))
        least = least[least]
        if (least == before).all():
            break
    linked = np.union1d(at_rows, at_columns)
    return ids[linked], ids[least[linked]]
