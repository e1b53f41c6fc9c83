"""Linking records of one person although their name or email address holds a typing slip.

Near names and near addresses are looked up once for each distinct text.  Records then meet
others under exactly the name, address and company that they seek, so a shared mailbox or
a large employer costs no comparisons beyond the matches it has.

All joins are merges: Spark takes the listed records for as small as the feeds' files and would
send them whole to every machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unicontact.operators.near_text import near_texts
from unicontact.plans.people import email_key, name_key
from unicontact.schemas import SENTINEL
from unicontact.session import ensure_checkpointing

NAMELESS = SENTINEL.lower()


def typed_keys(staged: DataFrame) -> DataFrame:
    """A feed's loaded rows as the (name, email, company_name, company_domain) that links compare."""
    return staged.select(name_key("name").alias("name"), email_key("email_address").alias("email"), "company_name", "company_domain")


def _counted(records: DataFrame, side: str) -> DataFrame:
    """Rows per name, address and company detail or details that a match can agree on."""
    details = [("company_name",), ("company_domain",), ("company_name", "company_domain")]
    known = lambda columns: F.when(~F.exists(F.array(*columns), F.isnull), F.struct(F.lit("+".join(columns)).alias("by"), F.array(*columns).alias("values")))
    ways = F.explode(F.array_compact(F.array(*[known(columns) for columns in details])))
    listed = records.where("email is not null").select(F.col("name").alias(f"{side}_name"), F.col("email").alias(f"{side}_email"), ways.alias("company"))
    return listed.groupBy(f"{side}_name", f"{side}_email", "company").agg(F.count(F.lit(1)).alias(f"{side}_rows")).checkpoint()


def near_links(crm: DataFrame, acme: DataFrame) -> DataFrame:
    """Matching pairs of crm and acme records, counted per names and addresses.

    Both tables are as :func:`typed_keys` gives them.  Records match when their addresses are at
    most one edit apart, their names too or either is missing ('n/a'), and their company names
    or domains are equal.  A null equals nothing and is near nothing; repeated rows count each.
    """
    ensure_checkpointing(crm.sparkSession)
    crm, acme = _counted(crm, "crm"), _counted(acme, "acme")
    named = crm.where(F.col("crm_name") != NAMELESS).select("crm_name")
    emails = near_texts(crm.select("crm_email"), acme.select("acme_email"))
    names = near_texts(named, acme.where(F.col("acme_name") != NAMELESS).select("acme_name"))
    # Stored, as Spark fails to compile a join's run-time filter on a constant name.
    sought = names.unionByName(named.distinct().withColumn("acme_name", F.lit(NAMELESS))).checkpoint()
    addressed = crm.join(emails.hint("merge"), "crm_email").checkpoint()
    by_name = addressed.join(sought.hint("merge"), "crm_name").join(acme.hint("merge"), ["acme_name", "acme_email", "company"])
    by_address = addressed.where(F.col("crm_name") == NAMELESS).join(acme.hint("merge"), ["acme_email", "company"])
    keys = ["crm_name", "crm_email", "acme_name", "acme_email"]
    # Pairs that agree on both details are listed under each of them and under both.
    sign = F.when(F.size("company.values") == 1, 1).otherwise(-1)
    pairs = F.sum(sign * F.col("crm_rows") * F.col("acme_rows")).alias("pairs")
    return by_name.unionByName(by_address.select(*by_name.columns)).groupBy(*keys).agg(pairs)
