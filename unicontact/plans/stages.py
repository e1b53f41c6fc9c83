"""Each stage of the consolidation as a job over the landing tables.

Every function takes a Spark session and the folder holding the landing tables
and returns the stage's rows; they compute the stages before their own in
memory and write nothing, so they can be run, inspected and compared alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unicontact.functions.normalize import collation_key, short_date
from unicontact.operators.dedupe import date_bounds
from unicontact.operators.enrich import canonical_order, complete_rows
from unicontact.operators.link import link_fold
from unicontact.operators.merge import earliest_creation, latest_update_text, merge_records
from unicontact.operators.sequence import with_sequence
from unicontact.plans import consolidate as C
from unicontact.plans.inputs import staged_feeds
from unicontact.presets import COMPAT, CORRECTED, Preset
from unicontact.schemas import ALL_FEEDS_COLUMNS, CONTACT_COLUMNS, FEED_COLUMNS


class Stages(C.Consolidation):
    """The consolidation stages over one set of landing tables, staged in memory."""

    def __init__(self, spark: SparkSession, data_dir: str, preset: Preset = COMPAT):
        self.feeds = staged_feeds(spark, data_dir, preset)
        super().__init__(self.feeds["rapid"], self.feeds["crm"], self.feeds["acme"], preset)


def group_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest creation and latest update per (name, ip_address) of the loaded rapid rows."""
    rapid = staged_feeds(spark, data_dir)["rapid"]
    return date_bounds(rapid, ("name", "ip_address")).select("name", "ip_address", "created_at", "updated_at")


def short_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rapid rows with both dates also written MM/DD/YY."""
    rapid = staged_feeds(spark, data_dir)["rapid"]
    return rapid.select(
        *FEED_COLUMNS["rapid"],
        short_date("created_at").alias("created_short"),
        short_date("updated_at").alias("updated_short"),
    )


def dedupe_rapid_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest rapid rows per (name, ip_address), with the group's earliest creation."""
    return Stages(spark, data_dir, COMPAT).deduped


def dedupe_rapid_latest_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """As dedupe_rapid_latest, keeping rows with no address, no name or no dates."""
    return Stages(spark, data_dir, CORRECTED).deduped


def link_rapid_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer link of the deduplicated rapid rows with the crm rows."""
    return Stages(spark, data_dir, COMPAT).rapid_crm


def link_rapid_crm_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rapid-crm link where a real value beats the 'N/A' sentinel."""
    return Stages(spark, data_dir, CORRECTED).rapid_crm


def link_all_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer link of acme with the rapid-crm result, acme values first."""
    return Stages(spark, data_dir, COMPAT).linked


def link_all_feeds_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-feeds link over the corrected rapid-crm result."""
    return Stages(spark, data_dir, CORRECTED).linked


def link_feed_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """The generic fold of the pairwise link over crm, deduplicated rapid and acme."""
    s = Stages(spark, data_dir, COMPAT)
    sides = [C.link_side(s.feeds["crm"], "crm"), C.link_side(s.deduped, "rapid"), C.link_side(s.feeds["acme"], "acme")]
    return link_fold(sides).select(*ALL_FEEDS_COLUMNS)


def combined_contacts_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15 published columns of the linked rows, one creation and one update date."""
    return Stages(spark, data_dir, COMPAT).combined


def fill_contact_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rows with nulls replaced by typed defaults."""
    return Stages(spark, data_dir, COMPAT).filled


def complete_company_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled rows whose four company attributes are all present."""
    return complete_rows(Stages(spark, data_dir, COMPAT).filled)


def company_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor attributes per company name."""
    return Stages(spark, data_dir, COMPAT).donors


def company_donors_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors over the corrected chain; the 'N/A' company has none."""
    return Stages(spark, data_dir, CORRECTED).donors


def enrich_company_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of a company takes its donor's four attributes."""
    return Stages(spark, data_dir, COMPAT).enriched


def enrich_company_attributes_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only missing company attributes are filled from the donor."""
    return Stages(spark, data_dir, CORRECTED).enriched


def merge_by_name_phone(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (name, phone_number), latest by MM/DD/YY text comparison."""
    return Stages(spark, data_dir, COMPAT).merged


def merge_by_name_phone_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chronological merge with the group's earliest creation; sentinel keys unmerged."""
    return Stages(spark, data_dir, CORRECTED).merged


def merge_by_name_phone_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge read literally: the survivor of merge_by_name_phone with an empty
    creation date and its update date as MM/DD/YY text."""
    merged = Stages(spark, data_dir, COMPAT).merged
    return merged.select(
        *[c for c in CONTACT_COLUMNS if c not in ("created_at", "updated_at")],
        F.lit("").alias("created_at"),
        F.coalesce(short_date("updated_at"), F.lit("//A/A")).alias("updated_at"),
    )


def latest_update_text_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merge key, the greatest update as MM/DD/YY text."""
    return latest_update_text(Stages(spark, data_dir, COMPAT).enriched)


def earliest_creation_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merge key, the least creation date."""
    return earliest_creation(Stages(spark, data_dir, COMPAT).enriched)


def number_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged contacts with contact_id 0 ... n-1 in canonical order."""
    return Stages(spark, data_dir, COMPAT).numbered


def contacts_in_name_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combined rows with their 0-based position in canonical order."""
    combined = Stages(spark, data_dir, COMPAT).combined
    return with_sequence(combined, canonical_order(), "position")
