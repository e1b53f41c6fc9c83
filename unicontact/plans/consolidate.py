"""The consolidation pipeline: each stage a DataFrame function, composed by a preset.

    rapid -> load -> keep latest per (name, ip) --+
    crm   -> load --------------------------------+-- link --+
    acme  -> load -------------------------------------------+-- link --+
      +-------------------------------------------------------------------+
      +-> date envelope -> defaults -> company enrichment -> merge per
          (name, phone) -> contact_id

Feed order matters: acme is linked against the rapid-crm result, never
against each feed alone, and enrichment runs before the merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.functions.normalize import collation_key, fill_defaults
from unicontact.operators.dedupe import keep_latest
from unicontact.operators.enrich import canonical_order, company_donors, enrich
from unicontact.operators.link import COLLATED_RULE, EXACT_RULE, link
from unicontact.operators.load import load_rows
from unicontact.operators.merge import merge_records
from unicontact.operators.sequence import with_sequence
from unicontact.presets import COMPAT, Preset
from unicontact.session import ensure_checkpointing
from unicontact.schemas import (
    ALL_FEEDS_COLUMNS,
    CONTACT_COLUMNS,
    CONTACT_DEFAULTS,
    DEDUPED_RAPID_COLUMNS,
    FEED_COLUMNS,
    FEED_DATES,
    FEED_OWN,
    RAPID_CRM_COLUMNS,
    SHARED,
)


def rule_for(preset: Preset):
    return COLLATED_RULE if preset.collated else EXACT_RULE


def staged_feed(raw: DataFrame, feed: str, preset: Preset = COMPAT) -> DataFrame:
    """The staging rows of a raw feed under ``preset`` (only the flag rule differs)."""
    return load_rows(raw, feed, flag_any_case=preset.flag_any_case)


def dedupe_rapid(rapid: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """Latest rapid rows per (name, ip_address), with the group's earliest creation date."""
    kept = keep_latest(
        rapid.select(*FEED_COLUMNS["rapid"]),
        keys=("name", "ip_address"),
        pass_through=preset.dedupe_pass_through,
        collated=preset.collated,
    )
    return kept.select(*DEDUPED_RAPID_COLUMNS)


def link_side(df: DataFrame, feed: str, keep=()) -> DataFrame:
    """A feed ready to be linked: shared columns, its own columns, its dates
    under per-feed names and any ``keep`` columns."""
    created, updated = FEED_DATES[feed]
    return df.select(
        *SHARED,
        *FEED_OWN[feed],
        F.col("created_at").alias(created),
        F.col("updated_at").alias(updated),
        *keep,
    )


def link_rapid_crm(deduped_rapid: DataFrame, crm: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """Full outer link of deduplicated rapid rows with crm rows, rapid values first."""
    linked = link(link_side(deduped_rapid, "rapid"), link_side(crm, "crm"), rule_for(preset), preset.skip_sentinels, larger="preferred")
    return linked.select(*RAPID_CRM_COLUMNS)


def link_all_feeds(acme: DataFrame, rapid_crm: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """Full outer link of acme rows with the rapid-crm result, acme values first."""
    linked = link(link_side(acme, "acme"), rapid_crm, rule_for(preset), preset.skip_sentinels)
    return linked.select(*ALL_FEEDS_COLUMNS)


def combined_contacts(linked: DataFrame, keep=()) -> DataFrame:
    """The 15 published columns and any ``keep`` columns; the six per-feed dates fold
    into the earliest creation and the latest update, nulls skipped."""
    created = F.least("rc", "ac", "cc").alias("created_at")
    updated = F.greatest("ru", "au", "cu").alias("updated_at")
    return linked.select(*[c for c in CONTACT_COLUMNS if c not in ("created_at", "updated_at")], created, updated, *keep)


def fill_contact_defaults(combined: DataFrame) -> DataFrame:
    """Nulls become -1, false, the text '"[]"' or 'N/A'; dates stay null."""
    return fill_defaults(combined, CONTACT_DEFAULTS)


def donors_for(filled: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    lead = [collation_key("name").alias("__name_key")] if preset.collated else []
    return company_donors(filled, order=[*lead, *CONTACT_COLUMNS], sentinel_key_has_donor=preset.sentinel_company_has_donor)


def enrich_contacts(filled: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """Company attributes copied from each company's donor row."""
    return enrich(filled, donors_for(filled, preset), fill_only=preset.enrich_fill_only)


def merge_contacts(enriched: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """One row per (name, phone_number) by the preset's recency rule."""
    return merge_records(
        enriched,
        recency=preset.recency,
        earliest_created=preset.merge_earliest_created,
        pass_through_sentinels=preset.merge_pass_through_sentinels,
    )


def contact_order(preset: Preset = COMPAT) -> list[Column]:
    """Canonical order; under collation the name key leads it."""
    order = canonical_order()
    if preset.collated:
        order = [collation_key("name").asc_nulls_first()] + order
    return order


def number_contacts(merged: DataFrame, preset: Preset = COMPAT) -> DataFrame:
    """contact_id 0 ... n-1 in canonical order, then the 15 columns.  A merge
    leaves one row per key, so rows are distinct unless sentinel keys pass
    through unmerged."""
    return with_sequence(
        merged.select(*CONTACT_COLUMNS),
        contact_order(preset),
        "contact_id",
        distinct=not preset.merge_pass_through_sentinels,
    )


class Consolidation:
    """The stages of one consolidation, built lazily and shared.

    With ``materialize`` (the default) the stages that later steps read more
    than once are checkpointed to the shared checkpoint folder: the
    deduplicated rapid rows and the rapid-crm link (each link reads both of its
    inputs twice) and the filled contact rows (enrichment reads them
    twice).  That computes each once and cuts the lineage, so a lost executor
    recomputes from the last checkpoint, not from the landing tables.
    """

    def __init__(self, rapid: DataFrame, crm: DataFrame, acme: DataFrame, preset: Preset = COMPAT, materialize: bool = True):
        self.rapid, self.crm, self.acme, self.preset = rapid, crm, acme, preset
        self.materialize = materialize
        if materialize:
            ensure_checkpointing(rapid.sparkSession)
        self._stages = {}

    def _stage(self, name, build, keep: bool = False):
        if name not in self._stages:
            df = build()
            self._stages[name] = df.checkpoint(eager=True) if (keep and self.materialize) else df
        return self._stages[name]

    @property
    def deduped(self) -> DataFrame:
        return self._stage("rapid_deduped", lambda: dedupe_rapid(self.rapid, self.preset), keep=True)

    @property
    def rapid_crm(self) -> DataFrame:
        return self._stage("rapid_crm_linked", lambda: link_rapid_crm(self.deduped, self.crm, self.preset), keep=True)

    @property
    def linked(self) -> DataFrame:
        return self._stage("all_feeds_linked", lambda: link_all_feeds(self.acme, self.rapid_crm, self.preset))

    @property
    def combined(self) -> DataFrame:
        return self._stage("combined_contacts", lambda: combined_contacts(self.linked))

    @property
    def filled(self) -> DataFrame:
        return self._stage("filled_contacts", lambda: fill_contact_defaults(self.combined), keep=True)

    @property
    def donors(self) -> DataFrame:
        return self._stage("company_donors", lambda: donors_for(self.filled, self.preset))

    @property
    def enriched(self) -> DataFrame:
        return self._stage(
            "enriched_contacts", lambda: enrich(self.filled, self.donors, fill_only=self.preset.enrich_fill_only)
        )

    @property
    def merged(self) -> DataFrame:
        return self._stage("merged_contacts", lambda: merge_contacts(self.enriched, self.preset))

    @property
    def numbered(self) -> DataFrame:
        return self._stage("contacts", lambda: number_contacts(self.merged, self.preset))

    def stages(self) -> dict:
        """Every stage built so far, by name."""
        return dict(self._stages)


def consolidate(rapid: DataFrame, crm: DataFrame, acme: DataFrame, preset: Preset = COMPAT, views: dict | None = None) -> DataFrame:
    """From staged feeds to numbered contacts.

    ``views``, when given, receives each stage by name, so a caller can publish
    or inspect it.
    """
    run = Consolidation(rapid, crm, acme, preset)
    numbered = run.numbered
    if views is not None:
        views.update({k: v for k, v in run.stages().items() if k != "contacts"})
    return numbered
