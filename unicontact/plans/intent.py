"""What each company's people research, month by month.

The topics come from the rapid feed's intent signals, which the consolidation only
carries along as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unicontact.plans.consolidate import staged_feed
from unicontact.plans.inputs import raw_feed

_GAP = r"[ \t\n\r]*+"
_TEXT = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
#: A JSON array that holds strings only.
TEXT_ARRAY = rf"\A{_GAP}\[{_GAP}(?:{_TEXT}{_GAP}(?:,{_GAP}{_TEXT}{_GAP})*+)?\]{_GAP}\z"


def company_topics(rapid: DataFrame) -> DataFrame:
    """(company, topic, month, people, previous_people) of loaded rapid rows.

    People are told apart by email address.  Rows without a domain, an email address,
    an update date or a sound array of topics take no part.  People are counted per
    company, topic and month before the months are compared, so a very large employer
    costs that comparison one row a month.
    """
    plain = lambda column: F.trim(F.lower(column))
    sound = rapid.where(
        F.col("company_domain").isNotNull() & F.col("email_address").isNotNull() & F.col("updated_at").isNotNull() & F.col("intent_signals").rlike(TEXT_ARRAY)
    )
    topics = sound.select(
        F.regexp_replace(plain("company_domain"), r"\Awww\.", "").alias("company"),
        F.explode(F.from_json("intent_signals", "array<string>")).alias("topic"),
        F.trunc("updated_at", "month").alias("month"),
        plain("email_address").alias("email"),
    )
    monthly = topics.groupBy("company", "topic", "month").agg(F.count_distinct("email").alias("people"))
    before = Window.partitionBy("company", "topic").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    return monthly.select("*", F.when(follows, F.lag("people").over(before)).otherwise(0).cast("long").alias("previous_people"))


def company_intent_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """People per company, topic and month, next to the month before."""
    return company_topics(staged_feed(raw_feed(spark, data_dir, "rapid"), "rapid"))
