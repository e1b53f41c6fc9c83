"""People, match weights, lineage, topics and lasting contact ids."""

from collections import Counter

import numpy as np
import pytest

import hand_case as H
from unicontact.plans.intent import company_intent_by_month, company_topics
from unicontact.plans.lineage import contact_sources
from unicontact.plans.match_weights import learn, match_weights, met_counts, outcome_counts
from unicontact.plans.people import people


def test_only_sound_arrays_of_texts_hold_topics(spark):
    signals = ['["a", "b", "a"]', ' [ "c\\u0041\\"" ] ', "[]", '["a", 1]', '["a", null]', '["a"', '["a"] x', "['a']", '"a"', '["a",]', None]
    rows = spark.createDataFrame([("WWW.x.example ", f"p{k}@x", s) for k, s in enumerate(signals)], "company_domain string, email_address string, intent_signals string")
    found = company_topics(rows.selectExpr("*", "DATE'2024-02-29' AS updated_at")).collect()
    assert {(r.company, r.topic, str(r.month), r.people, r.previous_people) for r in found} == {
        ("x.example", t, "2024-02-01", 1, 0) for t in ("a", "b", 'cA"')
    }


def test_people_are_joined_through_chains_of_details(spark):
    # Made-up people; one chain is long enough to need several rounds.
    chain = [("crm", "Zoe Él", f"z{k}@x", f"+1 ({k + 1:03}) 555-0000 x9") for k in range(40)] + [("acme", " zoe él", f"Z{k}@X ", f"{k:03}5550000") for k in range(1, 40)]
    others = [("rapid", "Zoe El", None, "12345"), ("rapid", "Zoe El", None, "12345"), ("rapid", "Bo", "z1@x", None), ("crm", "Bo", "", "N/A")]
    found = people(spark.createDataFrame(chain + others, "feed string, name string, email_address string, phone_number string")).collect()
    emails, phones = sorted(f"z{k}@x" for k in range(40)), [f"{k + 1:03}5550000" for k in range(40)]
    assert Counter((r.name, tuple(r.emails), tuple(r.phones), r.crm_rows, r.acme_rows, r.rapid_rows) for r in found) == Counter(
        [("zoe el", tuple(emails), tuple(phones), 40, 39, 0), ("bo", ("z1@x",), (), 0, 0, 1), ("bo", (), (), 1, 0, 0)] + 2 * [("zoe el", (), (), 0, 0, 1)]
    )


def _made_up_records(spark, seed: int, n: int):
    """Random records with few different values, so that many agree."""
    rng = np.random.default_rng(seed)
    pick = lambda *values: [values[k] for k in rng.integers(0, len(values), n)]
    rows = list(zip(pick("Al", "Bo", "N/A"), pick("a@x", "b@x", None), pick("1-2", "12", "34", "N/A"), pick("Chef", "Clerk", "N/A"), pick("Orbit", "Nimbus", None)))
    return rows, spark.createDataFrame(rows, "name string, email_address string, phone_number string, title string, company_name string")


def test_outcomes_equal_those_of_all_pairs(spark):
    (left, left_frame), (right, right_frame) = _made_up_records(spark, 1, 60), _made_up_records(spark, 2, 50)
    told_values = lambda row: [None if v == "N/A" else v for v in (row[1], None if row[2] == "N/A" else row[2].replace("-", ""), row[3], row[4])]
    want = Counter()
    for a in left:
        for b in right:
            if a[0] == b[0] != "N/A":
                want[tuple(None if None in (x, y) else x == y for x, y in zip(told_values(a), told_values(b)))] += 1
    found = match_weights(left_frame, right_frame).collect()
    assert {tuple(r)[:4]: r.pairs for r in found} == want
    assert all(0 <= r.same_person <= 1 for r in found)
    assert outcome_counts(left_frame.limit(0), right_frame) == {} and match_weights(left_frame.limit(0), right_frame).count() == 0


def test_learned_weights_tell_two_kinds_of_pairs_apart():
    both, none = learn({(15, 15): 90, (15, 0): 10, (15, 14): 5})[:2]
    assert both > 0.99 and none < 0.01


def test_every_contact_leads_to_its_landing_files(spark):
    raw = {f: H.frame(spark, t, f) for f, t in (("rapid", H.RAPID_CSV), ("crm", H.CRM_CSV), ("acme", H.ACME_CSV))}
    found = {(r.contact_id, r.feed): r.rows for r in contact_sources(raw).collect()}
    assert found == {
        (0, "acme"): 1, (0, "crm"): 1, (0, "rapid"): 1, (1, "rapid"): 1, (2, "rapid"): 1, (3, "crm"): 2,
        (4, "crm"): 1, (5, "acme"): 1, (6, "acme"): 1, (7, "crm"): 1, (7, "rapid"): 1,
    }


def test_small_feed_files_do_not_make_their_listed_records_count_as_small(spark, scratch):
    record = [("Ana", "a@x.example", "555", "Clerk", "Orbit")]  # made up
    spark.createDataFrame(record, "name string, email_address string, phone_number string, title string, company_name string").write.parquet(f"{scratch}/feed")
    feed = spark.read.parquet(f"{scratch}/feed")
    assert "Broadcast" not in met_counts(feed, feed)._jdf.queryExecution().executedPlan().toString()
