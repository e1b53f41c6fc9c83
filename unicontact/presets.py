"""Behaviour switches of the pipeline, bundled into presets.

``COMPAT`` keeps the established consolidation rules that existing consumers
of the contact table rely on, with ties made deterministic.  ``CORRECTED``
applies the rules as they are documented and stops their silent losses.  ``COLLATED`` is ``COMPAT`` with text keys compared
ignoring case and trailing spaces in the dedupe, link and ordering stages.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class Preset:
    name: str
    # do_not_call: exact 'TRUE' (False) or 'true' in any case (True).
    flag_any_case: bool = False
    # Dedupe: rows without address, nameless rows and undated groups pass through.
    dedupe_pass_through: bool = False
    # Links: a real value beats the 'N/A' sentinel in merged columns.
    skip_sentinels: bool = False
    # Enrichment: fill only sentinel cells instead of overwriting all four.
    enrich_fill_only: bool = False
    # Enrichment: the 'N/A' company has no donor.
    sentinel_company_has_donor: bool = True
    # Merge: 'text' compares dates as MM/DD/YY text, 'date' chronologically.
    recency: str = "text"
    # Merge: the survivor takes the group's earliest created_at.
    merge_earliest_created: bool = False
    # Merge: rows keyed by the sentinel pass through unmerged.
    merge_pass_through_sentinels: bool = False
    # Text keys compared after lower-casing and trimming trailing spaces.
    collated: bool = False


COMPAT = Preset(name="compat")

CORRECTED = Preset(
    name="corrected",
    flag_any_case=True,
    dedupe_pass_through=True,
    skip_sentinels=True,
    enrich_fill_only=True,
    sentinel_company_has_donor=False,
    recency="date",
    merge_earliest_created=True,
    merge_pass_through_sentinels=True,
)

COLLATED = replace(COMPAT, name="collated", collated=True)
