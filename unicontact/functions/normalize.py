"""Scalar rules applied to raw feed text and to contact rows.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.schemas import (
    DATE_COLUMNS,
    FLAG_COLUMNS,
    INT_COLUMNS,
    MAX_TEXT,
    NULL_TOKENS,
    SENTINEL,
)

_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_INTEGER = r"^-?[0-9]+\z"

# Text a missing date is compared as when dates are compared as MM/DD/YY text;
# '/' sorts below every digit, so a missing date is the lowest.
MISSING_SHORT_DATE = "//A/A"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_text_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """True when the value is exactly one of the null tokens (case and spaces count)."""
    return _col(c).isin(list(tokens))


def null_token(c: str | Column, tokens=NULL_TOKENS) -> Column:
    """The value, or null when it is a null token."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def missing_name(c: str | Column) -> Column:
    """A missing name becomes the sentinel, so a loaded name is never null."""
    return F.coalesce(_col(c), F.lit(SENTINEL))


def invalid_phone(c: str | Column) -> Column:
    """A phone starting with '-' becomes the sentinel; anything else is kept as typed."""
    c = _col(c)
    return F.when(c.startswith("-"), F.lit(SENTINEL)).otherwise(c)


def parse_flag(c: str | Column, any_case: bool = False) -> Column:
    """Exactly 'TRUE' is true (or 'true' in any case), other text false, null null."""
    c = _col(c)
    test = F.lower(c) == F.lit("true") if any_case else c == F.lit("TRUE")
    return F.when(c.isNotNull(), test)


def parse_date(c: str | Column) -> Column:
    """A date written exactly YYYY-MM-DD that names a real day, else null."""
    c = _col(c)
    return F.when(c.rlike(_ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_int(c: str | Column) -> Column:
    """An optional '-' and ASCII digits within the 32-bit range, else null."""
    c = _col(c)
    return F.when(c.rlike(_INTEGER), c.try_cast("int"))


def conform_column(column: str, value: Column, any_case: bool = False) -> tuple[Column, Column]:
    """The staged value of one declared column and whether it breaks a load rule.

    ``value`` is the raw text after token normalisation.  Names and phones get
    their sentinels, dates and integers are parsed, flags are read, and text must
    fit in ``MAX_TEXT`` characters.
    """
    if column in DATE_COLUMNS:
        typed = parse_date(value)
        return typed, value.isNotNull() & typed.isNull()
    if column in INT_COLUMNS:
        typed = parse_int(value)
        return typed, value.isNotNull() & typed.isNull()
    if column in FLAG_COLUMNS:
        return parse_flag(value, any_case), F.lit(False)
    if column == "name":
        typed = missing_name(value)
    elif column == "phone_number":
        typed = invalid_phone(value)
    else:
        typed = value
    return typed, F.coalesce(F.length(typed) > MAX_TEXT, F.lit(False))


def fill_defaults(df: DataFrame, defaults: dict) -> DataFrame:
    """Replace nulls by typed defaults; columns without a default stay as they are."""
    return df.select(
        *[
            F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
            for c in df.columns
        ]
    )


def short_date(c: str | Column) -> Column:
    """The date as MM/DD/YY text (two-digit year); never parse it back."""
    return F.date_format(_col(c), "MM/dd/yy")


def text_recency(c: str | Column) -> Column:
    """A date as the text that orders it when dates are compared as MM/DD/YY."""
    return F.coalesce(short_date(c), F.lit(MISSING_SHORT_DATE))


def collation_key(c: str | Column) -> Column:
    """Comparison key that ignores letter case and trailing spaces."""
    return F.rtrim(F.lower(_col(c)))
