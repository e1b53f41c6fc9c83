"""Connected components of large graphs.

Two steps alternate until nothing changes.  The first links every node's greater
neighbours to the least node it knows, the second links its lesser neighbours and
itself to the least of them.  Each keeps components whole and shortens every path,
so the number of rounds grows with the logarithm of the longest chain, and all edges
end as stars around the least node of each component.

A round consists of aggregates, which Spark combines before the shuffle, and
inner joins, whose hot keys adaptive execution splits; its edges are checkpointed to
cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.session import ensure_checkpointing


def components_of_links(links: DataFrame) -> DataFrame:
    """``links``: two columns of node ids.  Returns (node, component) with the least
    node of its component for every node that is not itself the least one.

    Links with a null end and links of a node to itself have no effect.
    """
    ensure_checkpointing(links.sparkSession)
    a, b = (F.col(c) for c in links.columns)
    edges = links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component")).distinct().checkpoint()
    state = _state(edges)
    while state[0]:
        least = _pairs(edges, ("node", "component"), ("component", "node")).groupBy("node").agg(F.min("component").alias("__least"))
        least = least.select(F.col("node").alias("component"), F.least("node", "__least").alias("__least"))
        edges = edges.join(least, "component").select("node", F.col("__least").alias("component")).distinct()
        least = edges.groupBy("node").agg(F.min("component").alias("__least"))
        linked = _pairs(edges.join(least, "node"), ("node", "__least"), ("component", "__least"))
        edges = linked.where("node > component").distinct().checkpoint()
        before, state = state, _state(edges)
        if state == before:
            break
    return edges


def _pairs(rows: DataFrame, *pairs: tuple[str, str]) -> DataFrame:
    """(node, component) for each of the pairs of columns of every row.

    A union would read the rows twice, and Spark can fail to plan a union of
    checkpointed rows whose known constraints name columns they no longer have.
    """
    both = [F.struct(F.col(a).alias("node"), F.col(b).alias("component")) for a, b in pairs]
    return rows.select(F.explode(F.array(*both)).alias("pair")).select("pair.node", "pair.component")


def _state(edges: DataFrame) -> tuple:
    """How many edges there are and a sum over their hashes: equal for equal edges."""
    row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def connected_components(records: DataFrame, edges: DataFrame) -> DataFrame:
    """``records``: (record_id); ``edges``: (record_id, token).  Records sharing a
    token are connected.  Returns (record_id, component): the least record id of
    each record's component.
    """
    ensure_checkpointing(records.sparkSession)
    edges = edges.select("record_id", "token").distinct().checkpoint()
    centres = edges.groupBy("token").agg(F.min("record_id").alias("__centre"))
    found = components_of_links(edges.join(centres, "token").select("record_id", "__centre"))
    return records.select("record_id").join(found.withColumnRenamed("node", "record_id"), "record_id", "left").select(
        "record_id", F.coalesce("component", "record_id").alias("component")
    )
