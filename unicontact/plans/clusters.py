"""Transitive clusters of linked records across and within feeds.

Pairwise links connect records that satisfy the match rule; chains of such
links can join records that no single link joins.  The clusters are the
connected components of direct links.  Pairs are never enumerated: records
are linked through tokens that stand for each way the rule can hold.

* A named record gets one token for (email, name, company name) and one for
  (email, name, company domain): records sharing either are directly linked.
* A record named 'N/A' matches any name, so for each (email, company name) and
  (email, company domain) held by such a record, one token joins every record
  with that email and value.  Every record on that token is directly linked to
  the nameless one, so the token adds no link the rule lacks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.operators.components import connected_components
from unicontact.plans.stages import Stages
from unicontact.presets import COMPAT
from unicontact.schemas import SENTINEL
from unicontact.session import ensure_checkpointing

_MATCH = ("name", "email_address", "company_name", "company_domain")


def rule_tokens(records: DataFrame) -> DataFrame:
    """(record_id, token) edges whose components are those of the match rule."""
    keyed = records.where(F.col("email_address").isNotNull())
    named = keyed.where(F.col("name") != SENTINEL)
    parts = []
    for kind, column in (("cn", "company_name"), ("cd", "company_domain")):
        parts.append(
            named.where(F.col(column).isNotNull()).select(
                "record_id", F.to_json(F.struct(F.lit(kind), "email_address", "name", column)).alias("token")
            )
        )
        wild = (
            keyed.where((F.col("name") == SENTINEL) & F.col(column).isNotNull())
            .select("email_address", column)
            .distinct()
        )
        holders = keyed.where(F.col(column).isNotNull()).join(wild, ["email_address", column], "left_semi")
        parts.append(
            holders.select("record_id", F.to_json(F.struct(F.lit("w" + kind), "email_address", column)).alias("token"))
        )
    return reduce(DataFrame.unionByName, parts)


def contact_clusters(records: DataFrame) -> DataFrame:
    """Per non-null email: records, clusters and the size of the largest cluster."""
    ensure_checkpointing(records.sparkSession)
    numbered = records.select(*_MATCH).withColumn("record_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    components = connected_components(numbered.select("record_id"), rule_tokens(numbered))
    labelled = numbered.where(F.col("email_address").isNotNull()).join(components, "record_id")
    sizes = labelled.groupBy("email_address", "component").agg(F.count(F.lit(1)).alias("size"))
    return sizes.groupBy("email_address").agg(
        F.sum("size").cast("long").alias("records"),
        F.count(F.lit(1)).alias("clusters"),
        F.max("size").cast("long").alias("largest"),
    )


def transitive_contact_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected clusters of crm, acme and deduplicated rapid records by the match rule."""
    s = Stages(spark, data_dir, COMPAT)
    records = reduce(DataFrame.unionByName, [s.feeds["crm"].select(*_MATCH), s.feeds["acme"].select(*_MATCH), s.deduped.select(*_MATCH)])
    return contact_clusters(records)
