"""Cheap estimates that size the work before it runs: distinct emails, feed
overlaps, hot addresses and arrival lags.

They use Spark's mergeable sketches (HyperLogLog++, theta sketches and the
approximate percentile), so each is one pass with map-side partial
aggregates and a fixed-size state per task, whatever the data size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.operators.load import conform_feed, staged_rows
from unicontact.plans.inputs import raw_feed, staged_feeds
from unicontact.schemas import FEEDS


def _emails(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = staged_feeds(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [feeds[f].where(F.col("email_address").isNotNull()).select(F.lit(f).alias("feed"), "email_address") for f in FEEDS],
    )


def approx_distinct_emails(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct emails per feed and over all three ('all').

    HyperLogLog++ estimates depend only on the merged registers, so they do not
    change with the order or partitioning of the rows; ``rsd`` 0.01 keeps the
    5% bound at several standard errors.
    """
    email = F.col("email_address")
    each = {f: F.when(F.col("feed") == f, email) for f in FEEDS} | {"all": email}
    row = _emails(spark, data_dir).agg(*[F.approx_count_distinct(emails, rsd).cast("double").alias(name) for name, emails in each.items()])
    return row.unpivot([], list(each), "feed", "distinct_emails")


def approx_feed_overlap(spark: SparkSession, data_dir: str, lg_nom_entries: int = 20) -> DataFrame:
    """Estimated distinct emails shared by each pair of feeds and by all three.

    One theta sketch per feed is built in a single pass and the sketches are
    intersected.  Below 2**``lg_nom_entries`` distinct emails a sketch is exact.
    """
    emails = _emails(spark, data_dir)
    sketches = emails.agg(
        *[
            F.theta_sketch_agg(F.when(F.col("feed") == f, F.col("email_address")), lg_nom_entries).alias(f)
            for f in FEEDS
        ]
    )
    combos = [("rapid+crm", ["rapid", "crm"]), ("rapid+acme", ["rapid", "acme"]), ("crm+acme", ["crm", "acme"]), ("rapid+crm+acme", ["rapid", "crm", "acme"])]
    entries = []
    for label, members in combos:
        sketch = reduce(lambda a, b: F.theta_intersection(a, b), [F.col(m) for m in members])
        entries.append(F.struct(F.lit(label).alias("feeds"), F.theta_sketch_estimate(sketch).cast("double").alias("shared_emails")))
    return sketches.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def approx_top_ip_addresses(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Addresses behind more than ``min_share`` of the addressed rapid rows.

    Counts are exact map-side combined aggregates (so every estimate bound
    holds); only the addresses above the share reach the result.
    """
    rapid = staged_feeds(spark, data_dir)["rapid"].where(F.col("ip_address").isNotNull())
    n = rapid.count()
    counts = rapid.groupBy("ip_address").agg(F.count(F.lit(1)).alias("rows"))
    hot = counts.where(F.col("rows") > F.lit(min_share * n))
    return hot.select(
        "ip_address",
        F.col("rows").cast("double").alias("rows_estimate"),
        (F.col("rows") / F.lit(float(n) if n else 1.0)).alias("share"),
    )


def arrival_lags(rapid_loaded: DataFrame) -> DataFrame:
    """Days, as a fraction, from the start of each row's update day (UTC) to the
    time its delivery file landed."""
    start = F.col("updated_at").cast("timestamp_ntz")
    micros = F.expr("timestampdiff(MICROSECOND, CAST(updated_at AS TIMESTAMP_NTZ), CAST(received_at AS TIMESTAMP_NTZ))")
    return rapid_loaded.where(F.col("updated_at").isNotNull() & start.isNotNull()).select(
        (micros / F.lit(86_400_000_000.0)).alias("lag_days")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99 and 0.999 of the arrival lag in days.

    The rank error is at most the row count divided by ``accuracy``.
    """
    rapid = staged_rows(conform_feed(raw_feed(spark, data_dir, "rapid"), "rapid"), "rapid", keep=("received_at",))
    quantiles = [0.5, 0.9, 0.99, 0.999]
    values = arrival_lags(rapid).agg(F.percentile_approx("lag_days", quantiles, accuracy).alias("v"))
    return values.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in quantiles]).alias("quantile"), F.col("v").alias("lag_days"))).alias("z")
    ).select(F.col("z.quantile").alias("quantile"), F.col("z.lag_days").alias("lag_days"))
