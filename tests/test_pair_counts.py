"""Pair counts of the link audits, against every pair and against rows worked out by hand."""

from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from unicontact.operators.link import link, link_fold, matched_groups
from unicontact.plans.audits import fanout_keys, match_breakdown, sentinel_overrides
from unicontact.schemas import SHARED

COLUMNS = ", ".join(f"{c} string" for c in SHARED)
some = lambda *values: st.sampled_from([*values, None])
people = st.lists(
    st.tuples(some("Ann", "Bo", "N/A"), some("a@x", "b@x"), some("1", "N/A"), st.just("N/A"), some("X", "N/A"), some("x.io")),
    max_size=8,
)


def person(name, email, company, domain):
    return (name, email, "1", "t", company, domain)


def matches(a, b):
    name, email, company, domain = (a[i] is not None and a[i] == b[i] for i in (0, 1, 4, 5))
    return email and (name or "N/A" in (a[0], b[0])) and (company or domain)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(people, people)
def test_counts_equal_those_of_all_pairs(spark, left, right):
    p, o = spark.createDataFrame(left, COLUMNS), spark.createDataFrame(right, COLUMNS)
    pairs = [(a, b) for a in left for b in right if matches(a, b)]
    clauses = Counter()
    for a, b in pairs:
        company, domain = (a[i] is not None and a[i] == b[i] for i in (4, 5))
        name = "equal" if a[0] is not None and a[0] == b[0] else "wildcard"
        clauses[name, "both" if company and domain else "name" if company else "domain"] += 1
    assert {(r[0], r[1]): r[2] for r in match_breakdown(p, o).collect()} == dict(clauses)
    per_email = Counter(a[1] for a, _ in pairs)
    assert {r.email_address: r.pairs for r in fanout_keys(p, o).collect()} == {e: n for e, n in per_email.items() if n > 1}
    beaten = {c: sum(a[i] == "N/A" and b[i] not in (None, "N/A") for a, b in pairs) for i, c in enumerate(SHARED)}
    assert {r.column_name: r.pairs for r in sentinel_overrides(p, o).collect()} == beaten


def test_hand_worked_breakdown(spark):
    p = spark.createDataFrame([person("Ann", "a@x", "X", "x.io"), person("N/A", "a@x", "X", None)], COLUMNS)
    o = spark.createDataFrame([person("Ann", "a@x", "X", "x.io"), person("Bo", "a@x", "Y", "x.io")], COLUMNS)
    # Ann-Ann agrees on both; N/A-Ann on the company name alone; Bo has another name than
    # Ann, and neither company name nor domain in common with the nameless row.
    assert {tuple(r) for r in match_breakdown(p, o).collect()} == {("equal", "both", 1), ("wildcard", "name", 1)}
    assert [tuple(r) for r in fanout_keys(p, o).collect()] == [("a@x", 2, 2, 2)]
    assert {r.column_name: r.pairs for r in sentinel_overrides(p, o).collect() if r.pairs} == {"name": 1}


def test_a_shared_mailbox_is_counted_without_its_pairs(spark):
    rows = spark.range(10_000).selectExpr(
        "concat('n', id % 5000) name", "'info@x' email_address", "'1' phone_number", "'t' title", "'X' company_name", "'x.io' company_domain"
    )
    assert [tuple(r) for r in match_breakdown(rows, rows).collect()] == [("equal", "both", 20_000)]
    same = rows.selectExpr("'Ann' name", *SHARED[1:])
    assert [tuple(r) for r in fanout_keys(same, same).collect()] == [("info@x", 10_000, 10_000, 100_000_000)]


@pytest.mark.parametrize("feeds", [2, 3, 4])
def test_a_fold_reads_each_feed_twice(spark, feeds):
    sides = [
        spark.createDataFrame([person("Ann", "a@x", "X", None), person(f"P{i}", None, "X", None)], COLUMNS).selectExpr("*", f"{i} own{i}")
        for i in range(feeds)
    ]
    linked = link_fold(sides)
    plan = linked._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
    assert plan.count("LogicalRDD") == 4
    assert linked.count() == feeds + 1


def test_link_keeps_rows_without_an_email(spark):
    rows = spark.createDataFrame([person("Ann", None, "X", None)] * 3, COLUMNS)
    assert link(rows, rows).count() == 6


@pytest.mark.parametrize("larger", ["preferred", "other"])
def test_a_link_shuffles_its_larger_side_once(spark, larger):
    rows = spark.createDataFrame([person("Ann", "a@x", "X", None), person("Bo", None, "X", None)], COLUMNS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        linked = link(rows.selectExpr("*", "1 mine").checkpoint(), rows.selectExpr("*", "2 yours").checkpoint(), larger=larger)
        assert len(linked.collect()) == 3
        plan = linked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("ReusedExchange") == 1


def test_ways_of_matching_are_listed_behind_the_shuffle(spark):
    rows = spark.createDataFrame([person("Ann", "a@x", "X", None)], COLUMNS)
    groups = matched_groups(rows, rows, {"p": F.lit(1)}, {"o": F.lit(1)})
    plan = groups._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Generate") < plan.index("Exchange")
