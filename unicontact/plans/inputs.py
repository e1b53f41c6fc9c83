"""Finding the landing tables of a deployment and staging them in memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from unicontact.presets import COMPAT, Preset
from unicontact.schemas import FEEDS
from unicontact.sources.feeds import read_landing_table
from unicontact.plans.consolidate import staged_feed


def landing_path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def raw_feed(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    """The landing table of one feed, as text."""
    return read_landing_table(spark, landing_path(data_dir, f"{feed}_feed"), feed)


def raw_feeds(spark: SparkSession, data_dir: str) -> dict:
    return {feed: raw_feed(spark, data_dir, feed) for feed in FEEDS}


def staged_feeds(spark: SparkSession, data_dir: str, preset: Preset = COMPAT) -> dict:
    """Staging rows of the three feeds, computed without writing the tables."""
    return {feed: staged_feed(raw_feed(spark, data_dir, feed), feed, preset) for feed in FEEDS}


def log_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """``feed_files`` (the poll log) or ``refresh_runs`` (the load-run log)."""
    return spark.read.parquet(landing_path(data_dir, name))
