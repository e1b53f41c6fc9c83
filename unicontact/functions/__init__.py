"""Column expressions: null tokens, sentinels, flags, type rules and dates."""

from unicontact.functions.normalize import (
    collation_key,
    conform_column,
    fill_defaults,
    invalid_phone,
    is_text_token,
    missing_name,
    null_token,
    parse_date,
    parse_flag,
    parse_int,
    short_date,
    text_recency,
)

__all__ = [
    "collation_key",
    "conform_column",
    "fill_defaults",
    "invalid_phone",
    "is_text_token",
    "missing_name",
    "null_token",
    "parse_date",
    "parse_flag",
    "parse_int",
    "short_date",
    "text_recency",
]
