"""Reading feeds, managing staging tables and views, and writing CSV output."""
from unicontact.sources.feeds import read_feed_csv, read_landing_table

__all__ = [
    "read_feed_csv",
    "read_landing_table",
]
