"""Randomised rows, small and full of collisions, against plain Python versions
of dedupe, link and merge written from their definitions."""

import datetime
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from unicontact.operators.dedupe import keep_latest
from unicontact.operators.link import link
from unicontact.operators.merge import merge_records
from unicontact.schemas import CONTACT_COLUMNS

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
names = st.sampled_from(["Ann", "ann", "N/A", "Bo"])
small = st.sampled_from(["x", "y", None])
dates = st.one_of(st.none(), st.dates(datetime.date(2022, 1, 1), datetime.date(2022, 1, 5)))


@SETTINGS
@given(st.lists(st.tuples(names, small, dates, dates, st.integers(0, 3)), max_size=14))
def test_keep_latest_matches_definition(spark, rows):
    df = spark.createDataFrame(rows, "name string, ip_address string, created_at date, updated_at date, v int")
    got = Counter(tuple(r) for r in keep_latest(df).collect())
    want = Counter()
    for n, ip, c, u, v in rows:
        group = [r for r in rows if r[0] == n and r[1] == ip]
        latest = max((r[3] for r in group if r[3] is not None), default=None)
        if ip is None or u is None or u != latest:
            continue
        earliest = min((r[2] for r in group if r[2] is not None), default=None)
        want[(n, ip, earliest, u, v)] += 1
    assert got == want


def _matches(a, b):
    if a[1] is None or a[1] != b[1]:
        return False
    if not (a[0] == b[0] or a[0] == "N/A" or b[0] == "N/A"):
        return False
    return (a[2] is not None and a[2] == b[2]) or (a[3] is not None and a[3] == b[3])


@SETTINGS
@given(
    st.lists(st.tuples(names, small, small, small), max_size=8),
    st.lists(st.tuples(names, small, small, small), max_size=8),
)
def test_link_matches_nested_loops(spark, left, right):
    cols = "name string, email_address string, company_name string, company_domain string"
    shared = ("name", "email_address", "company_name", "company_domain")
    lt = spark.createDataFrame([r + (i,) for i, r in enumerate(left)], cols + ", li int")
    rt = spark.createDataFrame([r + (i,) for i, r in enumerate(right)], cols + ", ri int")
    got = Counter(tuple(r) for r in link(lt, rt, shared=shared).select(*shared, "li", "ri").collect())
    want = Counter()
    matched_l, matched_r = set(), set()
    for i, a in enumerate(left):
        for j, b in enumerate(right):
            if _matches(a, b):
                want[tuple(x if x is not None else y for x, y in zip(a, b)) + (i, j)] += 1
                matched_l.add(i)
                matched_r.add(j)
    for i, a in enumerate(left):
        if i not in matched_l:
            want[a + (i, None)] += 1
    for j, b in enumerate(right):
        if j not in matched_r:
            want[b + (None, j)] += 1
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(names, st.sampled_from(["1", "N/A"]), st.sampled_from(["a", "b", "c"]), dates), max_size=12))
def test_merge_matches_definition(spark, rows):
    defaults = {c: "N/A" for c in CONTACT_COLUMNS}
    full = []
    for n, p, e, u in rows:
        r = dict(defaults, name=n, phone_number=p, email_address=e, company_revenue=-1, company_employees=-1, do_not_call=False, created_at=None, updated_at=u)
        full.append(tuple(r[c] for c in CONTACT_COLUMNS))
    types = ["string"] * 8 + ["int", "int", "string", "string", "boolean", "date", "date"]
    df = spark.createDataFrame(full, ", ".join(f"{c} {t}" for c, t in zip(CONTACT_COLUMNS, types)))
    got = Counter(tuple(r) for r in merge_records(df, recency="date").collect())
    want = Counter()
    for key in {(r[0], r[2]) for r in full}:
        group = [r for r in full if (r[0], r[2]) == key]
        low = datetime.date.min
        best = max(group, key=lambda r: (r[14] or low, r[14] is not None, tuple("" if v is None else str(v) for v in r)))
        want[best] += 1
    assert got == want
