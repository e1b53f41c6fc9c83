"""One test per edge-case decision and per odd input the pipeline must handle."""

import datetime
import os

from pyspark.sql import functions as F

from unicontact import COLLATED, COMPAT, CORRECTED
from unicontact.operators.dedupe import keep_latest
from unicontact.operators.link import COLLATED_RULE, EXACT_RULE, link
from unicontact.operators.load import conform_feed, quarantined_rows, staged_rows
from unicontact.operators.merge import merge_records
from unicontact.operators.sequence import with_sequence
from unicontact.plans.consolidate import Consolidation, dedupe_rapid, link_side, staged_feed
from unicontact.schemas import CONTACT_COLUMNS, landing_schema
from unicontact.sources.feeds import read_feed_csv

RAPID = landing_schema("rapid")


def rapid_rows(spark, rows):
    """Landing rapid rows from (name, email, ip, created, updated, do_not_call) tuples."""
    full = [
        (n, e, "555-0100", "t", "Co", "co.example", c, u, ip, None, dnc, "landing/rapid/x.csv", datetime.datetime(2024, 1, 1))
        for n, e, ip, c, u, dnc in rows
    ]
    return spark.createDataFrame(full, RAPID)


def test_flags_exact_or_any_case(spark):
    raw = rapid_rows(spark, [("A", "a@x", "1", None, None, v) for v in ("TRUE", "true", "True", "1", "FALSE", "", None, "NA")])
    exact = [r["do_not_call"] for r in staged_feed(raw, "rapid", COMPAT).collect()]
    loose = [r["do_not_call"] for r in staged_feed(raw, "rapid", CORRECTED).collect()]
    assert sorted(exact, key=str) == sorted([True, False, False, False, False, None, None, None], key=str)
    assert sorted(loose, key=str) == sorted([True, True, True, False, False, None, None, None], key=str)


def test_dedupe_drops_or_keeps_unaddressed_and_nameless(spark):
    # Two different nameless visitors behind one address, a row without an
    # address and a group without dates; all invented.
    raw = rapid_rows(
        spark,
        [
            (None, "p@x", "10.0.0.1", "2022-01-01", "2023-01-01", None),
            (None, "q@x", "10.0.0.1", "2021-01-01", "2023-06-01", None),
            ("Cy", "c@x", None, "2022-01-01", "2023-01-01", None),
            ("Di", "d@x", "10.0.0.2", "2022-01-01", None, None),
            ("Di", "d@x", "10.0.0.2", "2022-02-01", None, None),
        ],
    )
    compat = dedupe_rapid(staged_feed(raw, "rapid", COMPAT), COMPAT).collect()
    assert [(r["email_address"], r["created_at"]) for r in compat] == [("q@x", datetime.date(2021, 1, 1))]
    corrected = dedupe_rapid(staged_feed(raw, "rapid", CORRECTED), CORRECTED)
    assert sorted(r["email_address"] for r in corrected.collect()) == ["c@x", "d@x", "d@x", "p@x", "q@x"]


def test_keys_differing_in_case_and_trailing_spaces(spark):
    raw = rapid_rows(
        spark,
        [("Ann Lee", "a@x", "10.0.0.1", "2022-01-01", "2023-01-01", None), ("ann lee  ", "a@x", "10.0.0.1", "2021-01-01", "2023-05-01", None)],
    )
    staged = staged_feed(raw, "rapid")
    assert dedupe_rapid(staged, COMPAT).count() == 2
    collated = dedupe_rapid(staged, COLLATED).collect()
    assert [(r["name"], r["created_at"]) for r in collated] == [("ann lee  ", datetime.date(2021, 1, 1))]
    left = link_side(staged.limit(1).where(F.col("name") == "Ann Lee"), "rapid")
    crm = spark.createDataFrame(
        [("ANN LEE", "A@X ", "1", "t", "co", "x", None, None, "red")],
        "name string, email_address string, phone_number string, title string, company_name string, company_domain string, created_at date, updated_at date, favorite_color string",
    )
    right = link_side(crm, "crm")
    assert link(left, right, EXACT_RULE).count() == 2
    assert link(left, right, COLLATED_RULE).count() == 1


def test_sentinel_wins_or_yields(spark):
    a = spark.createDataFrame([("N/A", "e@x", "N/A", "t", "Co", "d")], "name string, email_address string, phone_number string, title string, company_name string, company_domain string")
    b = spark.createDataFrame([("Bo", "e@x", "555", None, "Co", "d", "blue")], "name string, email_address string, phone_number string, title string, company_name string, company_domain string, favorite_color string")
    plain = link(a, b).collect()[0]
    better = link(a, b, skip_sentinels=True).collect()[0]
    assert (plain["name"], plain["phone_number"], plain["title"]) == ("N/A", "N/A", "t")
    assert (better["name"], better["phone_number"], better["title"]) == ("Bo", "555", "t")


def test_null_email_matches_nothing_and_many_to_many_multiplies(spark):
    cols = "name string, email_address string, phone_number string, title string, company_name string, company_domain string"
    a = spark.createDataFrame([("A", "s@x", None, None, "Co", None)] * 2 + [("A", None, None, None, "Co", None)], cols)
    b = spark.createDataFrame([("A", "s@x", None, None, "Co", None)] * 3 + [("A", None, None, None, "Co", None)], cols)
    out = link(a.withColumn("pa", F.lit(1)), b.withColumn("pb", F.lit(1)))
    assert out.count() == 2 * 3 + 1 + 1
    assert out.where(F.col("email_address").isNull()).count() == 2


def test_load_rules_and_quarantine(spark):
    # Made-up rows for the test: over-long text, a revenue above the 32-bit range, a thousands separator,
    # impossible and malformed dates, a country 'NA' and a real comma value.
    long = "x" * 256
    acme = spark.createDataFrame(
        [
            ("Ann", "a@x", "555.1", "O'Brien, \"VP\"\nSales", "Co", "c", "2023-02-28", "2023-03-01", "NA", "Air", "1", "5", "f"),
            ("Bob", "b@x", "-1", long, "Co", "c", "2023-02-30", None, "US", "Air", "1,200", "2147483648", "f"),
            ("Cy", "c@x", None, "t", "Co", "c", "12/30/2023", "2023-12", "US", "Air", " 7", "-2147483648", "f"),
        ],
        landing_schema("acme"),
    )
    conformed = conform_feed(acme, "acme")
    good = staged_rows(conformed, "acme").collect()
    assert len(good) == 1
    assert good[0]["country"] is None and good[0]["title"] == "O'Brien, \"VP\"\nSales"
    bad = {r["name"]: r["failed_columns"] for r in quarantined_rows(conformed, "acme").collect()}
    assert bad == {
        "Bob": ["title", "created_at", "company_employees", "company_revenue"],
        "Cy": ["created_at", "updated_at", "company_employees"],
    }


def test_csv_feed_with_reordered_columns_and_header_only(spark, scratch):
    folder = os.path.join(scratch, "crm")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write('favorite_color,email_address,name,phone_number,title,company_name,company_domain,created_at,updated_at\n')
        f.write('red,e@x," Ann ",-555,"Head, ""Ops""\nEast",Co,co.example,2022-01-01,\n')
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write('name,email_address,phone_number,title,company_name,company_domain,created_at,updated_at,favorite_color\n')
    rows = staged_feed(read_feed_csv(spark, folder, "crm"), "crm").collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r["name"], r["phone_number"], r["title"], r["favorite_color"]) == (" Ann ", "N/A", 'Head, "Ops"\nEast', "red")


def test_sequence_is_dense_with_copies_and_blocks(spark):
    df = spark.createDataFrame([("b",)] * 7 + [("a",)] * 3 + [(None,)] * 2 + [("c",)], "k string")
    out = with_sequence(df, [F.col("k").asc_nulls_first()], "pos", partitions=3, block=2).collect()
    assert sorted(r["pos"] for r in out) == list(range(13))
    order = [r["k"] for r in sorted(out, key=lambda r: r["pos"])]
    assert order == [None] * 2 + ["a"] * 3 + ["b"] * 7 + ["c"]


def test_merge_text_order_and_sentinel_keys(spark):
    cols = ", ".join(f"{c} {t}" for c, t in zip(CONTACT_COLUMNS, ["string"] * 8 + ["int", "int", "string", "string", "boolean", "date", "date"]))
    base = ["Ed", "e@x", "555", "N/A", "N/A", "t", "Co", "d", -1, -1, "N/A", '"[]"', False]
    rows = [
        tuple(base[:1] + ["old@x"] + base[2:] + [datetime.date(2020, 1, 1), datetime.date(2022, 12, 15)]),
        tuple(base[:1] + ["new@x"] + base[2:] + [datetime.date(2021, 1, 1), datetime.date(2023, 1, 20)]),
        tuple(["N/A", "p@x", "N/A"] + base[3:] + [None, None]),
        tuple(["N/A", "q@x", "N/A"] + base[3:] + [None, None]),
    ]
    df = spark.createDataFrame(rows, cols)
    text = {r["email_address"] for r in merge_records(df, recency="text").collect()}
    assert text == {"old@x", "q@x"}
    dated = merge_records(df, recency="date", earliest_created=True, pass_through_sentinels=True).collect()
    assert sorted(r["email_address"] for r in dated) == ["new@x", "p@x", "q@x"]
    assert [r["created_at"] for r in dated if r["email_address"] == "new@x"] == [datetime.date(2020, 1, 1)]


def test_plan_has_no_nested_loops_or_python(spark):
    import hand_case as H

    feeds = {f: staged_feed(H.frame(spark, t, f), f) for f, t in (("rapid", H.RAPID_CSV), ("crm", H.CRM_CSV), ("acme", H.ACME_CSV))}
    run = Consolidation(feeds["rapid"], feeds["crm"], feeds["acme"], materialize=False)
    plan = run.merged._jdf.queryExecution().executedPlan().toString()
    for bad in ("NestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "SinglePartition"):
        assert bad not in plan, bad


def test_result_ignores_input_order_and_partitioning(spark):
    import hand_case as H

    def run(shuffle):
        feeds = {}
        for f, t in (("rapid", H.RAPID_CSV), ("crm", H.CRM_CSV), ("acme", H.ACME_CSV)):
            raw = H.frame(spark, t, f)
            if shuffle:
                raw = raw.orderBy(F.rand(7)).repartition(3)
            feeds[f] = staged_feed(raw, f)
        return sorted(tuple(r) for r in Consolidation(feeds["rapid"], feeds["crm"], feeds["acme"]).numbered.collect())

    assert run(False) == run(True)


def test_dedupe_and_merge_are_idempotent(spark):
    import hand_case as H

    rapid = staged_feed(H.frame(spark, H.RAPID_CSV, "rapid"), "rapid")
    once = dedupe_rapid(rapid)
    twice = keep_latest(once.select(*rapid.columns))
    assert sorted(map(tuple, once.select(*rapid.columns).collect())) == sorted(map(tuple, twice.collect()))
    feeds = {f: staged_feed(H.frame(spark, t, f), f) for f, t in (("rapid", H.RAPID_CSV), ("crm", H.CRM_CSV), ("acme", H.ACME_CSV))}
    merged = Consolidation(feeds["rapid"], feeds["crm"], feeds["acme"]).merged
    again = merge_records(merged)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))


def test_literal_merge_reading(spark):
    from conftest import data_dir
    from unicontact.plans.stages import merge_by_name_phone, merge_by_name_phone_literal

    folder = data_dir("sf0.001")
    merged = {(r["name"], r["phone_number"]): r for r in merge_by_name_phone(spark, folder).collect()}
    literal = merge_by_name_phone_literal(spark, folder).collect()
    assert len(literal) == len(merged)
    for r in literal:
        survivor = merged[(r["name"], r["phone_number"])]
        assert r["created_at"] == ""
        expected = survivor["updated_at"].strftime("%m/%d/%y") if survivor["updated_at"] else "//A/A"
        assert r["updated_at"] == expected
        assert r["email_address"] == survivor["email_address"]


def test_older_rows_of_a_group_are_dropped_before_the_shuffle(spark):
    rows = spark.range(0, 20_000, 1, 2).selectExpr("'Ann' name", "'192.0.2.1' ip_address", "date'2020-01-01' created_at", "date_add(date'2020-01-02', cast(id % 5000 as int)) updated_at", "id")
    kept = keep_latest(rows)
    assert kept.count() == 4
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
