"""Texts one edit apart, and the links that allow for them."""

import random
from collections import Counter

from unicontact.operators.near_text import near_texts
from unicontact.plans.typos import near_links


def near(a: str | None, b: str | None) -> bool:
    """At most one character inserted, removed or replaced, tried at every place."""
    if a is None or b is None or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_near_texts_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    some = lambda: [None, "", "é", "🙂a", "a🙂a"] + ["".join(rng.choices("abé🙂", k=rng.randint(0, 6))) for _ in range(150)]
    left, right = some(), some()
    frame = lambda texts, name: spark.createDataFrame([(t,) for t in texts], f"{name} string")
    found = [tuple(r) for r in near_texts(frame(left, "a"), frame(right, "b")).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in left for b in right if near(a, b)}


SCHEMA = "name string, email string, company_name string, company_domain string"


def _made_up_records(seed: int, n: int) -> list[tuple]:
    """Random records with few different values, so that many are near."""
    rng = random.Random(seed)
    names, emails = ["n/a", "al", "all", "bo", "bob", "n/b", ""], ["al@x", "all@x", "bl@x", "sales@x", None]
    return [(rng.choice(names), rng.choice(emails), rng.choice(["Orbit", "Nimbus", None]), rng.choice(["o.example", "n.example", None])) for _ in range(n)]


def test_links_equal_those_of_all_pairs(spark):
    crm, acme = _made_up_records(1, 120), _made_up_records(2, 100)
    want = Counter()
    for a in crm:
        for b in acme:
            same_company = any(x is not None and x == y for x, y in zip(a[2:], b[2:]))
            if near(a[1], b[1]) and (near(a[0], b[0]) or "n/a" in (a[0], b[0])) and same_company:
                want[a[:2] + b[:2]] += 1
    found = near_links(spark.createDataFrame(crm, SCHEMA), spark.createDataFrame(acme, SCHEMA)).collect()
    assert len(found) == len(want) and {tuple(r)[:4]: r.pairs for r in found} == want


def test_empty_feeds_have_no_links(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_links(none, spark.createDataFrame(_made_up_records(3, 5), SCHEMA)).count() == 0


def test_small_files_do_not_make_the_listings_count_as_small(spark, scratch):
    spark.createDataFrame([("al",)], "a string").write.parquet(f"{scratch}/texts")
    texts = spark.read.parquet(f"{scratch}/texts")
    found = near_texts(texts, texts.withColumnRenamed("a", "b"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
