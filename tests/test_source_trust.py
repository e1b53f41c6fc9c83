"""Trust in feeds, against a plain loop over claims and on made-up feeds with a bad one."""

import random
from collections import defaultdict

import pytest

from unicontact.plans.source_trust import claims, judge_claims

SCHEMA = "name string, email_address string, phone_number string, title string, company_domain string"


def _made_up_feeds(people: int, right: dict[str, float], seed: int = 4) -> dict[str, list[tuple]]:
    """Feeds that tell a person's true details with a probability of their own."""
    rng, feeds = random.Random(seed), {feed: [] for feed in right}
    for k in range(people):
        for feed, share in right.items():
            told = lambda true, wrong: true if rng.random() < share else f"{wrong}{rng.randint(0, 9)}"
            for _ in range(rng.choice([0, 1, 1, 2])):
                feeds[feed].append((f"P{k}", f"p{k}@x", told("555-000-1111", "555-000-222"), told("Chef", "Clerk"), told("www.a.example", "b")))
    return feeds


def _judged_by_loop(feeds: dict[str, list[tuple]]) -> tuple[dict, dict]:
    told = defaultdict(lambda: defaultdict(set))
    for feed, rows in feeds.items():
        for name, email, phone, title, company in rows:
            digits = "".join(c for c in phone or "" if c.isdigit())
            values = {"phone": digits[-10:] if len(digits) >= 10 else None, "title": title and title.lower(), "company": company and company.removeprefix("www.")}
            for attribute, value in values.items():
                if value is not None and name != "N/A" and email:
                    told[name.lower(), email, attribute][value].add(feed)
    told = {key: values for key, values in told.items() if len(set().union(*values.values())) > 1}
    trust, change = {(f, a): 0.8 for f in feeds for a in ("phone", "title", "company")}, 1.0

    def judge() -> dict:
        found = {}
        for key, values in told.items():
            weights = {}
            for value in values:
                weights[value] = 1.0
                for other, by in values.items():
                    for f in by:
                        weights[value] *= trust[f, key[2]] if other == value else 1 - trust[f, key[2]]
            found |= {(*key, value): (values[value], w / sum(weights.values())) for value, w in weights.items()}
        return found

    while change > 1e-9:
        true, made = defaultdict(float), defaultdict(int)
        for (_, _, attribute, _), (by, probability) in judge().items():
            for f in by:
                true[f, attribute] += probability
                made[f, attribute] += 1
        learned = {key: (1 + true[key]) / (2 + made[key]) for key in trust}
        change, trust = max(abs(learned[key] - trust[key]) for key in trust), learned
    return judge(), trust


def test_judgement_equals_a_plain_loop_and_finds_the_bad_feed(spark):
    feeds = _made_up_feeds(150, {"crm": 0.9, "acme": 0.85, "rapid": 0.3})
    feeds["crm"] += [("N/A", "p1@x", "555-000-1111", "Chef", None), ("P1", None, "555-000-1111", "Chef", None), ("Alone", "al@x", None, "Chef", None)]
    judged, trust = judge_claims(claims({feed: spark.createDataFrame(rows, SCHEMA) for feed, rows in feeds.items()}))
    want, want_trust = _judged_by_loop(feeds)
    rows = judged.collect()
    assert len(rows) == len(want)
    for r in rows:
        by, probability = want[r.name, r.email, r.attribute, r.value]
        assert r.feeds == sorted(by) and r.probability == pytest.approx(probability, abs=1e-6)
    assert trust == pytest.approx(want_trust, abs=1e-6)
    assert all(trust["rapid", a] < 0.5 < 0.75 < trust["crm", a] for a in ("phone", "title", "company"))


def test_feeds_that_share_nobody_are_not_judged(spark):
    feeds = {feed: spark.createDataFrame([(feed, "a@x", None, "Chef", None)], SCHEMA) for feed in ("crm", "acme", "rapid")}
    judged, trust = judge_claims(claims(feeds))
    assert judged.count() == 0 and set(trust.values()) == {0.5}
