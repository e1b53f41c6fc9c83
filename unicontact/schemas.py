"""Column layout of the three feeds, of the staging tables and of the output."""

from __future__ import annotations

from pyspark.sql import types as T

FEEDS = ("crm", "acme", "rapid")

# Columns every feed starts with; the six identity columns are merged by links.
SHARED = ("name", "email_address", "phone_number", "title", "company_name", "company_domain")
DATES = ("created_at", "updated_at")

# Declared columns of each feed, in staging-table order.
FEED_COLUMNS = {
    "crm": SHARED + DATES + ("favorite_color",),
    "acme": SHARED + DATES + ("country", "company_industry", "company_employees", "company_revenue"),
    "rapid": SHARED + DATES + ("ip_address", "intent_signals", "do_not_call"),
}

# Columns that the landing tables carry besides the declared ones.
LANDING_EXTRAS = {
    "crm": ("source_file",),
    "acme": ("source_file",),
    "rapid": ("source_file", "received_at"),
}

DATE_COLUMNS = frozenset(DATES)
INT_COLUMNS = frozenset({"company_employees", "company_revenue"})
FLAG_COLUMNS = frozenset({"do_not_call"})

# Text that pandas reads as a missing value by default; a raw value exactly
# equal to one of these becomes null when a feed is loaded.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Stand-in for a missing name, an invalid phone and, after defaults, any text.
SENTINEL = "N/A"

# Longest text the staging tables accept (VARCHAR(255)).
MAX_TEXT = 255


def staging_type(column: str) -> T.DataType:
    if column in DATE_COLUMNS:
        return T.DateType()
    if column in INT_COLUMNS:
        return T.IntegerType()
    if column in FLAG_COLUMNS:
        return T.BooleanType()
    return T.StringType()


def staging_schema(feed: str) -> T.StructType:
    return T.StructType([T.StructField(c, staging_type(c), True) for c in FEED_COLUMNS[feed]])


def landing_schema(feed: str) -> T.StructType:
    """The feed as it lands: every declared column is text."""
    fields = [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[feed]]
    fields.append(T.StructField("source_file", T.StringType(), True))
    if feed == "rapid":
        fields.append(T.StructField("received_at", T.TimestampNTZType(), True))
    return T.StructType(fields)


# Per-feed names of the two record dates once feeds are linked.
FEED_DATES = {
    "rapid": ("rc", "ru"),
    "crm": ("cc", "cu"),
    "acme": ("ac", "au"),
}

# Columns each feed contributes on its own to a link, besides its dates.
FEED_OWN = {
    "rapid": ("ip_address", "intent_signals", "do_not_call"),
    "crm": ("favorite_color",),
    "acme": ("company_industry", "company_employees", "company_revenue", "country"),
}

RAPID_CRM_COLUMNS = SHARED + (
    "ip_address", "intent_signals", "do_not_call", "favorite_color", "ru", "rc", "cu", "cc",
)

ALL_FEEDS_COLUMNS = SHARED + (
    "company_industry", "company_employees", "company_revenue", "country",
    "ip_address", "intent_signals", "do_not_call", "favorite_color",
    "au", "ac", "ru", "rc", "cu", "cc",
)

DEDUPED_RAPID_COLUMNS = SHARED + ("ip_address", "intent_signals", "do_not_call", "created_at", "updated_at")

# The 15 published contact columns, in output order; also the canonical order.
CONTACT_COLUMNS = (
    "name", "email_address", "phone_number", "country", "favorite_color", "title",
    "company_name", "company_domain", "company_revenue", "company_employees",
    "company_industry", "intent_signals", "do_not_call", "created_at", "updated_at",
)

COMPANY_ATTRIBUTES = ("country", "company_revenue", "company_employees", "company_industry")

# Typed defaults for nulls in the combined contact rows; dates stay null.
CONTACT_DEFAULTS = {
    "company_revenue": -1,
    "company_employees": -1,
    "do_not_call": False,
    "intent_signals": '"[]"',
}
for _column in CONTACT_COLUMNS:
    if _column not in CONTACT_DEFAULTS and _column not in DATE_COLUMNS:
        CONTACT_DEFAULTS[_column] = SENTINEL
del _column

# Value that marks a missing company attribute after defaults.
ATTRIBUTE_SENTINELS = {
    "country": SENTINEL,
    "company_revenue": -1,
    "company_employees": -1,
    "company_industry": SENTINEL,
}

CONTACT_TYPES = {c: staging_type(c) for c in CONTACT_COLUMNS}
