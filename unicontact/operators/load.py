"""Loading a feed: token normalisation, sentinels, flags and the staging types.

A row whose values all conform becomes a typed staging row.  A row that breaks
a rule is quarantined with its raw values and the names of the failing columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql import functions as F

from unicontact.functions.normalize import conform_column, null_token
from unicontact.schemas import FEED_COLUMNS, LANDING_EXTRAS, landing_schema, staging_schema

FAILED = "failed_columns"
CONFORMS = "__conforms"
_RAW = "__raw_"


def normalise_tokens(df: DataFrame, columns=None) -> DataFrame:
    """Null tokens become real nulls in the given columns (all text columns by default)."""
    columns = set(columns) if columns is not None else {
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"
    }
    return df.select(*[null_token(c).alias(c) if c in columns else F.col(c) for c in df.columns])


def conforming_columns(feed: str, landed, flag_any_case: bool = False) -> list[Column]:
    """The columns of :func:`conform_feed` for a raw feed that has the columns ``landed``.

    A job that loads many small batches builds them once, as that takes longer than
    loading such a batch.
    """
    typed, conforms = [], F.lit(True)
    for column in FEED_COLUMNS[feed]:
        value, failed = conform_column(column, null_token(column), flag_any_case)
        typed.append(value.alias(column))
        conforms = conforms & ~failed
    extras = [F.col(c) for c in LANDING_EXTRAS[feed] if c in landed]
    raws = [F.col(c).alias(_RAW + c) for c in FEED_COLUMNS[feed]]
    return [*typed, *raws, *extras, conforms.alias(CONFORMS)]


def conform_feed(raw: DataFrame, feed: str, flag_any_case: bool = False) -> DataFrame:
    """Typed declared columns, the raw text as ``__raw_<column>``, any landing
    extras, and ``__conforms``: whether every value of the row keeps the rules.

    The test is one boolean expression, so the load stays in generated code;
    the list of failing columns is only built for quarantined rows.
    """
    return raw.select(*conforming_columns(feed, raw.columns, flag_any_case))


def failed_columns(feed: str, flag_any_case: bool = False) -> Column:
    """The declared columns, in order, whose raw value breaks a rule (for rows
    that break at least one; built from string functions that stay in
    generated code)."""
    failures = []
    for column in FEED_COLUMNS[feed]:
        _, failed = conform_column(column, null_token(F.col(_RAW + column)), flag_any_case)
        failures.append(F.when(failed, F.lit(column)))
    return F.split(F.concat_ws(",", *failures), ",")


def staged_rows(conformed: DataFrame, feed: str, keep=()) -> DataFrame:
    """Rows that conform, as the staging table holds them (plus any ``keep`` columns)."""
    return conformed.where(F.col(CONFORMS)).select(*FEED_COLUMNS[feed], *keep)


def quarantined_rows(conformed: DataFrame, feed: str, failed: Column | None = None) -> DataFrame:
    """Rows that break a rule: raw values, landing extras and the failed columns
    (``failed``, where a job has built them already)."""
    extras = [c for c in LANDING_EXTRAS[feed] if c in conformed.columns]
    return conformed.where(~F.col(CONFORMS)).select(
        *[F.col(_RAW + c).alias(c) for c in FEED_COLUMNS[feed]], *extras, (failed_columns(feed) if failed is None else failed).alias(FAILED)
    )


def load_rows(raw: DataFrame, feed: str, flag_any_case: bool = False, keep=()) -> DataFrame:
    """The staging rows of a raw feed, without writing anything."""
    return staged_rows(conform_feed(raw, feed, flag_any_case), feed, keep)


def quarantine_schema(feed: str) -> T.StructType:
    """The quarantine table: raw values as ``raw_<column>``, landing extras and
    the failed columns."""
    fields = [T.StructField("raw_" + c, T.StringType()) for c in FEED_COLUMNS[feed]]
    extras = landing_schema(feed)
    fields += [extras[c] for c in LANDING_EXTRAS[feed]]
    fields.append(T.StructField(FAILED, T.ArrayType(T.StringType())))
    return T.StructType(fields)


def load_feed(warehouse, raw: DataFrame, feed: str, flag_any_case: bool = False) -> DataFrame:
    """Replace the feed's staging table and its quarantine table in full, in one pass.

    The raw feed is read once and written once, partitioned by whether the row
    conforms: conforming rows carry their typed values and are the staging
    table, the others carry their raw text and failed columns and are the
    quarantine.  Each side's unused columns are null, which Parquet stores at
    almost no cost.  Both tables are created from their declared schemas when
    absent, and loading twice leaves one copy.
    """
    conformed = conform_feed(raw, feed, flag_any_case)
    ok = F.col(CONFORMS)
    extras = [c for c in LANDING_EXTRAS[feed] if c in conformed.columns]
    out = conformed.select(
        *[F.when(ok, F.col(c)).alias(c) for c in FEED_COLUMNS[feed]],
        *[F.when(~ok, F.col(_RAW + c)).alias("raw_" + c) for c in FEED_COLUMNS[feed]],
        *[F.when(~ok, F.col(c)).alias(c) for c in extras],
        F.when(~ok, failed_columns(feed, flag_any_case)).alias(FAILED),
        ok.alias("conforms"),
    )
    folder = warehouse.load_folder(feed)
    out.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("conforms").parquet(folder)
    for name, schema in ((f"{feed}_staging", staging_schema(feed)), (f"{feed}_quarantine", quarantine_schema(feed))):
        warehouse.make_folder(warehouse.location(name))
        warehouse.ensure_table(name, schema)
        warehouse.refresh(name)
    return warehouse.table(f"{feed}_staging")
