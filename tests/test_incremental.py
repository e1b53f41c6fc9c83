"""Incremental consolidation against full runs, and changes between exports."""

import os
import random
from collections import Counter

import pytest

from compare import assert_same_rows
from conftest import data_dir
from unicontact.plans.snapshots import FEED_SNAPSHOT_CHANGES_SQL, feed_snapshot_changes
from unicontact.schemas import FEED_COLUMNS

#: Made-up values, few enough that rows often share names, addresses, companies and dates.
VALUES = {
    "name": ["Ann", "ann ", "Bo", None, "N/A"],
    "email_address": ["a@x.example", "A@x.example", "b@x.example", "c@x.example", None],
    "phone_number": ["1", "2", "-3", None],
    "title": ["t", "u", "t" * 300],
    "company_name": ["Orbit", "Nimbus", None],
    "company_domain": ["orbit.example", None],
    "created_at": ["2022-01-01", "2021-06-01", None],
    "updated_at": ["2023-01-01", "2022-12-31", "2023-02-30", None],
    "country": ["US", "CA", None],
    "company_employees": ["5", "7", "1,000", None],
    "company_revenue": ["50", "70"],
    "ip_address": ["192.0.2.1", "192.0.2.2", None],
    "do_not_call": ["TRUE", "true", None],
}


def made_up_rows(rng, feed, many):
    return [tuple(rng.choice(VALUES.get(c, ["v", "w"])) for c in FEED_COLUMNS[feed]) for _ in range(many)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_snapshot_changes(spark, folder):
    assert_same_rows(feed_snapshot_changes(spark, data_dir(folder)), data_dir(folder), FEED_SNAPSHOT_CHANGES_SQL)
