"""How far each feed can be trusted, learned from where the feeds contradict each other.

For each person and detail exactly one claimed value is taken to be true.  A feed that
agrees with trusted feeds gains trust, and a value claimed by trusted feeds becomes
likelier; both are computed in turn until they settle.

How likely a value is follows from the feeds that claim it and from how many of the person's
values each set of feeds claims.  People alike in that are counted first, so a round reads
these counts and no claims.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from unicontact.plans.inputs import staged_feeds
from unicontact.plans.jobs import warehouse_for
from unicontact.plans.people import email_key, name_key, phone_key
from unicontact.presets import COMPAT
from unicontact.schemas import FEEDS, SENTINEL
from unicontact.session import ensure_checkpointing

ATTRIBUTES = ("phone", "title", "company")
#: Feeds in the order of their bits; a set of feeds is the sum of its bits.
CLAIMANTS = tuple(sorted(FEEDS))
SETS = range(1, 1 << len(CLAIMANTS))
PERSON = ("name", "email")

TRUST_SCHEMA = T.StructType([T.StructField("feed", T.StringType()), T.StructField("attribute", T.StringType()), T.StructField("trust", T.DoubleType())])

Trust = dict[tuple[str, str], float]


def claims(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per person, attribute and claimed value, with the set of feeds claiming it.

    ``feeds`` holds loaded rows.  A person is a name with an email address; records without
    one of them make no claims.
    """
    plain = lambda column: F.trim(F.lower(column))
    values = {"phone": phone_key("phone_number"), "title": plain("title"), "company": F.regexp_replace(plain("company_domain"), r"^www\.", "")}

    def claimed(feed: str) -> DataFrame:
        bit = F.lit(1 << CLAIMANTS.index(feed)).alias("feeds")
        people = feeds[feed].select(name_key("name").alias("name"), email_key("email_address").alias("email"), *[v.alias(a) for a, v in values.items()])
        listed = F.inline(F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("value")) for a in ATTRIBUTES]))
        return people.where((F.col("name") != SENTINEL.lower()) & F.col("email").isNotNull()).select(*PERSON, listed, bit).where("value is not null")

    return reduce(DataFrame.unionByName, [claimed(f) for f in CLAIMANTS]).groupBy(*PERSON, "attribute", "value").agg(F.bit_or("feeds").alias("feeds"))


def _odds(spark: SparkSession, trust: Trust) -> DataFrame:
    """Per attribute the weight of a value claimed by each set of feeds: one row for each attribute."""

    def weight(attribute: str, feeds: int) -> float:
        of = [trust[f, attribute] for k, f in enumerate(CLAIMANTS) if feeds >> k & 1]
        return reduce(lambda product, t: product * t / (1 - t), of, 1.0)

    return spark.createDataFrame([(a, [weight(a, s) for s in SETS]) for a in ATTRIBUTES], "attribute string, odds array<double>")


def _weighed(column: str, sets=SETS):
    """The weight of all values that some sets of feeds claim, out of their counts."""
    return reduce(lambda a, b: a + b, [F.col(column)[s - 1] * F.col("odds")[s - 1] for s in sets])


def learn_trust(patterns: DataFrame, start: float = 0.8, tolerance: float = 1e-9) -> Trust:
    """The trust in each feed for each attribute.

    ``patterns``: attribute, ``claimed`` (values per set of feeds) and how many ``people`` have it.
    A feed without claims on an attribute is trusted by half.
    """
    held = {f: [s for s in SETS if s >> k & 1] for k, f in enumerate(CLAIMANTS)}
    made = lambda feed: F.sum(F.col("people") * reduce(lambda a, b: a + b, [F.col("claimed")[s - 1] for s in held[feed]])).alias(feed)
    right = lambda feed: F.sum(F.col("people") * _weighed("claimed", held[feed]) / _weighed("claimed")).alias(feed)

    def sums(rows: DataFrame, of) -> Trust:
        found = {r.attribute: r for r in rows.groupBy("attribute").agg(*[of(f) for f in CLAIMANTS]).collect()}
        return {(f, a): found[a][f] if a in found else 0 for f in CLAIMANTS for a in ATTRIBUTES}

    trust = {(f, a): start for f in CLAIMANTS for a in ATTRIBUTES}
    total, change = sums(patterns, made), 1.0
    while change > tolerance:
        true = sums(patterns.join(_odds(patterns.sparkSession, trust), "attribute"), right)
        learned = {key: (1 + true[key]) / (2 + total[key]) for key in trust}
        change = max(abs(learned[key] - trust[key]) for key in trust)
        trust = learned
    return trust


def judge_claims(found: DataFrame) -> tuple[DataFrame, Trust]:
    """Every contested or confirmed value with the probability that it is true, and the learned trust.

    ``found`` is as :func:`claims` gives it.  Attributes of a person that a single feed tells
    about are left out.
    """
    spark = found.sparkSession
    ensure_checkpointing(spark)
    found = found.checkpoint()
    claimed = F.array(*[F.count_if(F.col("feeds") == s) for s in SETS]).alias("claimed")
    compared = found.groupBy(*PERSON, "attribute").agg(F.bit_or("feeds").alias("all"), claimed).where(F.bit_count("all") > 1).drop("all").checkpoint()
    trust = learn_trust(compared.groupBy("attribute", "claimed").agg(F.count(F.lit(1)).alias("people")).checkpoint())
    names = F.array_compact(F.array(*[F.when(F.col("feeds").bitwiseAND(1 << k) > 0, F.lit(f)) for k, f in enumerate(CLAIMANTS)]))
    judged = found.join(compared, [*PERSON, "attribute"]).join(_odds(spark, trust), "attribute")
    probability = F.col("odds")[F.col("feeds") - 1] / _weighed("claimed")
    return judged.select(*PERSON, "attribute", "value", names.alias("feeds"), probability.alias("probability")), trust


def learn_source_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """People's phones, titles and companies by how likely each claimed value is true.

    The learned trust of each feed and attribute is stored in the table ``source_trust``.
    """
    judged, trust = judge_claims(claims(staged_feeds(spark, data_dir)))
    rows = spark.createDataFrame([(*key, value) for key, value in trust.items()], TRUST_SCHEMA)
    warehouse_for(spark, data_dir, COMPAT.name).replace_table("source_trust", rows, TRUST_SCHEMA)
    return judged
