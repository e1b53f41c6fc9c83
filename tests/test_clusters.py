"""Transitive clusters against a brute-force union-find over all pairs."""

from collections import Counter, defaultdict

from conftest import data_dir
from unicontact.plans.clusters import contact_clusters, transitive_contact_clusters
from unicontact.plans.stages import Stages

MATCH = ("name", "email_address", "company_name", "company_domain")


def linked(a, b):
    name_a, email_a, cn_a, cd_a = a
    name_b, email_b, cn_b, cd_b = b
    if email_a is None or email_a != email_b:
        return False
    if not (name_a == name_b or name_a == "N/A" or name_b == "N/A"):
        return False
    return (cn_a is not None and cn_a == cn_b) or (cd_a is not None and cd_a == cd_b)


def brute_force(records):
    parent = list(range(len(records)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    by_email = defaultdict(list)
    for i, r in enumerate(records):
        if r[1] is not None:
            by_email[r[1]].append(i)
    for members in by_email.values():
        for x in range(len(members)):
            for y in range(x + 1, len(members)):
                if linked(records[members[x]], records[members[y]]):
                    parent[find(members[x])] = find(members[y])
    out = {}
    for email, members in by_email.items():
        sizes = Counter(find(i) for i in members)
        out[email] = (len(members), len(sizes), max(sizes.values()))
    return out


def as_dict(df):
    return {r["email_address"]: (r["records"], r["clusters"], r["largest"]) for r in df.collect()}


def test_hand_built_chains(spark):
    # Made-up records: a nameless record bridges two different names, a
    # domain chain, a null email that links nothing, and repeated rows.
    rows = [
        ("Ann", "a@x.example", "Orbit", None),
        ("Bob", "a@x.example", "Orbit", "orbit.example"),
        ("N/A", "a@x.example", "Orbit", None),
        ("Ann", "a@x.example", "Other", "orbit.example"),
        ("Cy", "c@x.example", "Nimbus", "n.example"),
        ("Cy", "c@x.example", "Nimbus Inc", "n.example"),
        ("Cy", "c@x.example", "Nimbus Inc", "other.example"),
        ("Cy", "c@x.example", None, None),
        ("Di", None, "Orbit", "orbit.example"),
        ("Di", "d@x.example", "Orbit", None),
        ("Di", "d@x.example", "Orbit", None),
        ("Ed", "e@x.example", "Orbit", None),
        ("Fay", "e@x.example", "Orbit", None),
    ]
    df = spark.createDataFrame(rows, "name string, email_address string, company_name string, company_domain string")
    assert as_dict(contact_clusters(df)) == brute_force(rows)


def test_feeds_match_brute_force(spark):
    folder = data_dir("odd")
    s = Stages(spark, folder)
    records = []
    for df in (s.feeds["crm"], s.feeds["acme"], s.deduped):
        records += [tuple(r) for r in df.select(*MATCH).collect()]
    assert as_dict(transitive_contact_clusters(spark, folder)) == brute_force(records)
