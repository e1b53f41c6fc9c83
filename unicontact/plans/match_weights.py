"""How strongly each agreeing detail shows that two namesakes are one person.

A share of all pairs of equal names are one person; each detail agrees with one
probability for them and with another for namesakes.  Expectation-maximisation learns
the probabilities from how often each combination of outcomes occurs.

The pairs themselves are never built.  Each record is listed once for every subset of
its known details, equal lists are counted on each side, and joining the counts gives
the pairs that agree at least on a subset; inclusion and exclusion turns these into
pairs that agree exactly there.  So a very common name costs its records, not
their product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.plans.consolidate import staged_feed
from unicontact.plans.inputs import raw_feed
from unicontact.schemas import SENTINEL

DETAILS = ("email", "phone", "title", "company")
_SUBSETS = range(1 << len(DETAILS))


def _details() -> dict[str, Column]:
    """The compared values; null where a record doesn't tell."""
    told = lambda column: F.when(F.col(column) != SENTINEL, F.col(column))
    digits = F.regexp_replace("phone_number", "[^0-9]", "")
    return {"email": told("email_address"), "phone": F.when(digits != "", digits), "title": told("title"), "company": told("company_name")}


def _counted_subsets(records: DataFrame, count: str) -> DataFrame:
    """Records per name, known details (as bits), subset of these and the subset's values."""
    values = records.where(F.col("name") != SENTINEL).select("name", *[v.alias(d) for d, v in _details().items()])
    known = sum((F.when(F.col(d).isNotNull(), 1 << k).otherwise(0) for k, d in enumerate(DETAILS)), F.lit(0))
    held = lambda subset: F.array(*[F.col(d) for k, d in enumerate(DETAILS) if subset >> k & 1]).cast("array<string>")
    subsets = [F.when(F.col("known").bitwiseAND(s) == s, F.struct(F.lit(s).alias("subset"), held(s).alias("values"))) for s in _SUBSETS]
    listed = values.withColumn("known", known).select("name", F.col("known").alias(f"{count}_known"), F.explode(F.array_compact(F.array(*subsets))).alias("agree"))
    return listed.groupBy("name", f"{count}_known", "agree").agg(F.count(F.lit(1)).alias(count))


def met_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Counts of both sides for equal names and equal agreeing details.

    A record has up to 16 rows here, which Spark does not foresee from the size of the
    feed's files, so it is told not to send either side whole to every machine.
    """
    return _counted_subsets(left, "left").join(_counted_subsets(right, "right").hint("merge"), ["name", "agree"])


def outcome_counts(left: DataFrame, right: DataFrame) -> dict[tuple[int, int], int]:
    """Pairs of equal names by (known details, agreeing details), both as bits.

    At most 3 ** 4 combinations exist, so the result stays small whatever the data.
    """
    sums = met_counts(left, right).groupBy(F.col("left_known").bitwiseAND(F.col("right_known")).alias("known"), F.col("agree.subset").alias("subset")).agg(
        F.sum(F.col("left") * F.col("right")).alias("pairs")
    )
    at_least = {(r.known, r.subset): r.pairs for r in sums.collect()}
    exact = {}
    for known, agree in at_least:
        more = [s for s in _SUBSETS if s & agree == agree]
        pairs = sum((-1) ** (s ^ agree).bit_count() * at_least.get((known, s), 0) for s in more)
        if pairs:
            exact[known, agree] = pairs
    return exact


def learn(outcomes: dict[tuple[int, int], int], tolerance: float = 1e-9) -> np.ndarray:
    """The probability of being one person for each combination, in the order given.

    A detail that no pair knows keeps its first probabilities.
    """
    bits = 1 << np.arange(len(DETAILS))
    known, agree = (np.array([o[k] for o in outcomes], int)[:, None] & bits > 0 for k in (0, 1))
    pairs = np.array(list(outcomes.values()), float)

    def likelihood(agreeing: np.ndarray) -> np.ndarray:
        return np.where(known, np.where(agree, agreeing, 1 - agreeing), 1.0).prod(1)

    def share_agreeing(weights: np.ndarray, before: np.ndarray) -> np.ndarray:
        told = weights @ known
        return np.where(told > 0, weights @ agree / np.where(told > 0, told, 1), before)

    def same_person() -> np.ndarray:
        one, two = share * likelihood(same), (1 - share) * likelihood(other)
        return one / np.maximum(one + two, np.finfo(float).tiny)

    share, same, other = 0.5, np.full(len(DETAILS), 0.9), np.full(len(DETAILS), 0.1)
    change = np.inf if len(pairs) else 0.0
    while change > tolerance:
        one = same_person()
        learned = one @ pairs / pairs.sum(), share_agreeing(one * pairs, same), share_agreeing((1 - one) * pairs, other)
        change = max(np.abs(new - old).max() for new, old in zip(learned, (share, same, other)))
        share, same, other = learned
    return same_person()


def match_weights(left: DataFrame, right: DataFrame) -> DataFrame:
    """One row per combination of outcomes: its pairs and their probability of being one
    person.  Without pairs there are no rows."""
    outcomes = outcome_counts(left, right)
    told = lambda known, agree, k: bool(agree >> k & 1) if known >> k & 1 else None
    rows = [
        (*[told(known, agree, k) for k in range(len(DETAILS))], pairs, float(probability))
        for ((known, agree), pairs), probability in zip(outcomes.items(), learn(outcomes))
    ]
    return left.sparkSession.createDataFrame(rows, ", ".join(f"{d}_agrees boolean" for d in DETAILS) + ", pairs long, same_person double")


def learn_match_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcomes of comparing crm and acme namesakes, each with its probability of being one person."""
    return match_weights(*[staged_feed(raw_feed(spark, data_dir, feed), feed) for feed in ("crm", "acme")])
