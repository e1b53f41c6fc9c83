"""Files and values that loads once misread, each with its expected rows."""

import csv
import os
import time

import pytest

from unicontact import COLLATED
from unicontact.functions.normalize import parse_date, parse_int
from unicontact.operators.components import components_of_links
from unicontact.plans.consolidate import donors_for
from unicontact.schemas import CONTACT_COLUMNS, FEED_COLUMNS
from unicontact.sources.feeds import read_feed_csv


def test_files_with_other_column_orders_load_by_name(spark, scratch):
    names = "name,email_address,phone_number,title,company_name,company_domain,created_at,updated_at,favorite_color".split(",")
    for file, columns in (("a.csv", names), ("b.csv", names[::-1])):
        with open(os.path.join(scratch, file), "w") as out:
            out.write(",".join(columns) + "\n" + ",".join(f"{file}:{c}" for c in columns) + "\n")
    rows = read_feed_csv(spark, scratch, "crm").collect()
    assert sorted((r["name"], r["favorite_color"]) for r in rows) == [(f"{f}:name", f"{f}:favorite_color") for f in ("a.csv", "b.csv")]


def test_files_load_whatever_their_names(spark, scratch):
    names = FEED_COLUMNS["rapid"]
    files = ["a b.csv", "c[1].csv", "d{2}.csv", "e%20f.csv", "g+h.csv", "i*j.csv", "k?.csv", "ü.csv"]
    for file in files:
        with open(os.path.join(scratch, file), "w") as out:
            out.write("other," + ",".join(names) + "\n" + "".join(f'x,"{file},\n{k}"' + "," * (len(names) - 1) + "\n" for k in range(3)))
    rows = read_feed_csv(spark, scratch, "rapid").collect()
    assert sorted((r["name"], os.path.basename(r["source_file"])) for r in rows) == sorted((f"{file},\n{k}", file) for file in files for k in range(3))


def test_a_file_without_a_declared_column_is_named(spark, scratch):
    with open(os.path.join(scratch, "short.csv"), "w") as out:
        out.write("name\nAnn\n")
    with pytest.raises(Exception, match="short.csv lacks declared columns"):
        read_feed_csv(spark, scratch, "crm").collect()


def test_a_trailing_line_break_is_not_part_of_a_number_or_date(spark):
    rows = spark.createDataFrame([("7", "2024-01-02"), ("7\n", "2024-01-02\n")], "n string, d string").select(parse_int("n"), parse_date("d")).collect()
    assert [tuple(x is None for x in r) for r in rows] == [(False, False), (True, True)]


def test_collated_donor_is_first_by_name_without_case(spark):
    def contact(name, country):
        values = dict.fromkeys(CONTACT_COLUMNS) | {"name": name, "company_name": "Co", "country": country, "company_industry": "i", "company_revenue": 1, "company_employees": 1}
        return tuple(values[c] for c in CONTACT_COLUMNS)

    kinds = {"company_revenue": "int", "company_employees": "int", "do_not_call": "boolean", "created_at": "date", "updated_at": "date"}
    rows = spark.createDataFrame([contact("Zed", "ZZ"), contact("adam", "AA")], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in CONTACT_COLUMNS))
    assert [r["country"] for r in donors_for(rows, COLLATED).collect()] == ["AA"]


def test_components_of_a_long_chain_and_a_hub(spark):
    chain = [(k, k + 1) for k in range(300)]
    hub = [(1000, 1001 + k) for k in range(50)]
    found = {r["node"]: r["component"] for r in components_of_links(spark.createDataFrame([*chain, *hub, (7, 7), (None, 3)], "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 301)} | {1001 + k: 1000 for k in range(50)}
    assert components_of_links(spark.createDataFrame([], "a long, b long")).count() == 0
