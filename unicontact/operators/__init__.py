"""DataFrame operators of the consolidation: load, dedupe, link, enrich, merge, number."""

from unicontact.operators.dedupe import date_bounds, keep_latest
from unicontact.operators.enrich import canonical_order, company_donors, complete_rows, enrich, is_complete
from unicontact.operators.link import COLLATED_RULE, EXACT_RULE, MatchRule, link, link_fold, matched_groups, unmatched_rows
from unicontact.operators.load import conform_feed, load_feed, load_rows, normalise_tokens, quarantined_rows, staged_rows
from unicontact.operators.merge import earliest_creation, latest_update_text, merge_records, recency_key
from unicontact.operators.sequence import with_sequence

__all__ = [
    "COLLATED_RULE",
    "EXACT_RULE",
    "MatchRule",
    "canonical_order",
    "company_donors",
    "complete_rows",
    "conform_feed",
    "date_bounds",
    "earliest_creation",
    "enrich",
    "is_complete",
    "keep_latest",
    "latest_update_text",
    "link",
    "link_fold",
    "load_feed",
    "load_rows",
    "matched_groups",
    "merge_records",
    "normalise_tokens",
    "quarantined_rows",
    "recency_key",
    "staged_rows",
    "unmatched_rows",
    "with_sequence",
]
