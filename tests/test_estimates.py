"""Sketch estimates within their stated bounds of the exact answers."""

from conftest import data_dir
from compare import duck
from unicontact.plans import estimates
from unicontact.plans.reference_sql import loaded_feed_cte

FOLDERS = ["odd", "sf0.01"]


def _exact_emails(folder):
    con = duck(folder)
    ctes = ", ".join(loaded_feed_cte(f) for f in ("crm", "acme", "rapid"))
    con.execute(
        f"CREATE TEMP TABLE e AS WITH {ctes} SELECT 'crm' AS feed, email_address FROM crm_ok UNION ALL "
        f"SELECT 'acme', email_address FROM acme_ok UNION ALL SELECT 'rapid', email_address FROM rapid_ok"
    )
    return con


def test_distinct_emails_within_five_percent(spark):
    for name in FOLDERS:
        folder = data_dir(name)
        con = _exact_emails(folder)
        exact = dict(con.execute("SELECT feed, count(DISTINCT email_address) FROM e GROUP BY 1").fetchall())
        exact["all"] = con.execute("SELECT count(DISTINCT email_address) FROM e").fetchone()[0]
        got = {r["feed"]: r["distinct_emails"] for r in estimates.approx_distinct_emails(spark, folder).collect()}
        assert set(got) == set(exact)
        for feed, n in exact.items():
            assert abs(got[feed] - n) <= 0.05 * n, (feed, got[feed], n)


def test_distinct_emails_ignore_partitioning(spark):
    folder = data_dir("sf0.01")
    a = {r["feed"]: r["distinct_emails"] for r in estimates.approx_distinct_emails(spark, folder).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r["feed"]: r["distinct_emails"] for r in estimates.approx_distinct_emails(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b


def test_feed_overlap_within_bounds(spark):
    combos = {"rapid+crm": ("rapid", "crm"), "rapid+acme": ("rapid", "acme"), "crm+acme": ("crm", "acme"), "rapid+crm+acme": ("rapid", "crm", "acme")}
    for name in FOLDERS:
        folder = data_dir(name)
        con = _exact_emails(folder)
        got = {r["feeds"]: r["shared_emails"] for r in estimates.approx_feed_overlap(spark, folder).collect()}
        for label, feeds in combos.items():
            names = ", ".join(f"'{f}'" for f in feeds)
            shared = con.execute(
                f"SELECT count(*) FROM (SELECT email_address FROM e WHERE feed IN ({names}) AND email_address IS NOT NULL "
                f"GROUP BY 1 HAVING count(DISTINCT feed) = {len(feeds)})"
            ).fetchone()[0]
            union = con.execute(f"SELECT count(DISTINCT email_address) FROM e WHERE feed IN ({names})").fetchone()[0]
            assert abs(got[label] - shared) <= max(0.05 * shared, 0.005 * union), (label, got[label], shared)


def test_top_addresses_and_lag_quantiles(spark):
    for name in FOLDERS:
        folder = data_dir(name)
        con = duck(folder)
        rows = con.execute(
            f"WITH {loaded_feed_cte('rapid', keep=('received_at',))} SELECT ip_address, count(*) FROM rapid_ok "
            f"WHERE ip_address IS NOT NULL GROUP BY 1"
        ).fetchall()
        n = sum(c for _, c in rows)
        got = {r["ip_address"]: r["rows_estimate"] for r in estimates.approx_top_ip_addresses(spark, folder).collect()}
        for ip, c in rows:
            if c > 0.01 * n:
                assert ip in got
            if c < 0.005 * n:
                assert ip not in got
            if ip in got:
                assert abs(got[ip] - c) <= 0.001 * n
        lags = sorted(
            v for (v,) in con.execute(
                f"WITH {loaded_feed_cte('rapid', keep=('received_at',))} SELECT epoch_us(received_at - CAST(updated_at AS TIMESTAMP)) "
                f"/ 86400000000.0 FROM rapid_ok WHERE updated_at IS NOT NULL"
            ).fetchall()
        )
        m = len(lags)
        for r in estimates.approx_arrival_lag_quantiles(spark, folder).collect():
            below = sum(1 for v in lags if v < r["lag_days"] - 1e-9)
            at_most = sum(1 for v in lags if v <= r["lag_days"] + 1e-9)
            target = r["quantile"] * m
            assert below - 0.005 * m <= target <= at_most + 0.005 * m, (r, below, at_most, target)
