"""Audits of the feeds and of each consolidation stage.

They answer where data goes missing, which rules fire and how much each
source overlaps the others.  All are aggregates: Spark combines them on the
map side, so a hot key (a proxy address, the sentinel name, a shared mailbox)
reaches the shuffle as one partial row per partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from unicontact.functions.normalize import null_token, parse_date, parse_int, text_recency
from unicontact.operators.enrich import canonical_order
from unicontact.operators.enrich import enrich
from unicontact.operators.link import link_fold, matched_groups, unmatched_rows
from unicontact.operators.load import conform_feed, staged_rows
from unicontact.plans import consolidate as C
from unicontact.plans.inputs import raw_feed, staged_feeds
from unicontact.plans.stages import Stages
from unicontact.presets import COMPAT, CORRECTED
from unicontact.schemas import (
    ATTRIBUTE_SENTINELS,
    COMPANY_ATTRIBUTES,
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    FEEDS,
    INT_COLUMNS,
    MAX_TEXT,
    NULL_TOKENS,
    SENTINEL,
    SHARED,
)


def _count_if(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("long")


def _unpivot(df: DataFrame, ids, entries) -> DataFrame:
    """Turn one wide row into one row per entry; ``entries`` are structs."""
    return df.select(*ids, F.explode(F.array(*entries)).alias("__e")).select(*ids, "__e.*")


# --- raw feeds -----------------------------------------------------------------


def quality_profile(raw: DataFrame, feed: str) -> DataFrame:
    """Per declared column: rows, nulls, null tokens, values over 255 characters and
    values that break a type rule, all in one pass over the feed."""
    aggs, entries = [F.count(F.lit(1)).alias("rows")], []
    for i, c in enumerate(FEED_COLUMNS[feed]):
        v = F.col(c)
        normalised = null_token(c)
        if c in DATE_COLUMNS:
            bad = normalised.isNotNull() & parse_date(normalised).isNull()
        elif c in INT_COLUMNS:
            bad = normalised.isNotNull() & parse_int(normalised).isNull()
        elif c == "do_not_call":
            bad = normalised.isNotNull() & ~normalised.isin("TRUE", "FALSE")
        else:
            bad = F.lit(False)
        aggs += [
            _count_if(v.isNull()).alias(f"n{i}"),
            _count_if(v.isin(list(NULL_TOKENS))).alias(f"t{i}"),
            _count_if(F.length(v) > MAX_TEXT).alias(f"l{i}"),
            _count_if(bad).alias(f"b{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("rows"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"t{i}").alias("tokens"),
                F.col(f"l{i}").alias("over_255"),
                F.col(f"b{i}").alias("nonconforming"),
            )
        )
    wide = raw.agg(*aggs)
    return _unpivot(wide.select(F.lit(feed).alias("feed"), "*"), ["feed"], entries)


def feed_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, tokens, over-long values and type failures of every raw feed column."""
    parts = [quality_profile(raw_feed(spark, data_dir, f), f) for f in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def failing_values(raw: DataFrame, feed: str) -> DataFrame:
    """Distinct raw values that make a row fail its load, with the broken rule."""
    entries = []
    for c in FEED_COLUMNS[feed]:
        if c == "do_not_call":
            continue
        v = null_token(c)
        if c in DATE_COLUMNS:
            entries.append(F.when(v.isNotNull() & parse_date(v).isNull(), F.struct(F.lit(c).alias("column_name"), v.alias("value"), F.lit("date").alias("reason"))))
        if c in INT_COLUMNS:
            entries.append(F.when(v.isNotNull() & parse_int(v).isNull(), F.struct(F.lit(c).alias("column_name"), v.alias("value"), F.lit("integer").alias("reason"))))
        entries.append(F.when(F.length(v) > MAX_TEXT, F.struct(F.lit(c).alias("column_name"), v.alias("value"), F.lit("too_long").alias("reason"))))
    failures = raw.select(F.explode(F.array_compact(F.array(*entries))).alias("__e")).select("__e.*")
    return failures.groupBy("column_name", "value", "reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(feed).alias("feed"), "column_name", "value", "reason", "rows"
    )


def nonconforming_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value that fails a load, per feed, column and rule, with its row count."""
    return reduce(DataFrame.unionByName, [failing_values(raw_feed(spark, data_dir, f), f) for f in FEEDS])


# --- deduplication -----------------------------------------------------------------


def _latest_per_group(rapid: DataFrame, keys) -> DataFrame:
    """Per group: rows, the latest update and how many rows hold it (two map-side
    combined aggregates instead of a window over the whole group)."""
    per_date = rapid.groupBy(*keys, "updated_at").agg(F.count(F.lit(1)).alias("n"))
    return per_date.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.max("updated_at").alias("latest_update"),
        F.coalesce(F.max_by("n", "updated_at"), F.lit(0)).cast("long").alias("latest_rows"),
    )


def rapid_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(name, ip_address) groups of at least two loaded rapid rows: sizes, tied latest rows, emails."""
    rapid = staged_feeds(spark, data_dir)["rapid"].where(F.col("ip_address").isNotNull())
    keys = ["name", "ip_address"]
    groups = _latest_per_group(rapid, keys).where(F.col("rows") >= 2)
    emails = rapid.groupBy(*keys).agg(F.countDistinct("email_address").alias("distinct_emails"))
    return groups.join(emails, keys).select(
        "name", "ip_address", F.col("rows").cast("long"), "latest_rows", "distinct_emails", "latest_update"
    )


def nameless_ip_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses whose nameless rapid rows carry two or more distinct emails."""
    rapid = staged_feeds(spark, data_dir)["rapid"]
    nameless = rapid.where((F.col("name") == SENTINEL) & F.col("ip_address").isNotNull())
    return (
        nameless.groupBy("ip_address")
        .agg(F.count(F.lit(1)).alias("nameless_rows"), F.countDistinct("email_address").alias("distinct_emails"))
        .where(F.col("distinct_emails") >= 2)
    )


def dedup_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loaded rapid rows that deduplication removes, by reason: null_ip, null_updated, older."""
    rapid = staged_feeds(spark, data_dir)["rapid"]
    keys = ["name", "ip_address"]
    per_date = rapid.groupBy(*keys, "updated_at").agg(F.count(F.lit(1)).alias("n"))
    groups = per_date.groupBy(*keys).agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("updated_at").isNull(), F.col("n")).otherwise(0)).alias("undated"),
        F.coalesce(F.max_by("n", "updated_at"), F.lit(0)).alias("latest"),
    )
    addressed = F.col("ip_address").isNotNull()
    totals = groups.agg(
        F.sum(F.when(~addressed, F.col("rows")).otherwise(0)).alias("null_ip"),
        F.sum(F.when(addressed, F.col("undated")).otherwise(0)).alias("null_updated"),
        F.sum(F.when(addressed, F.col("rows") - F.col("undated") - F.col("latest")).otherwise(0)).alias("older"),
    )
    return _unpivot(
        totals,
        [],
        [
            F.struct(F.lit(r).alias("reason"), F.coalesce(F.col(r), F.lit(0)).cast("long").alias("rows"))
            for r in ("null_ip", "null_updated", "older")
        ],
    )


def late_rows(rapid: DataFrame) -> DataFrame:
    """Rows that arrived after a newer update of their (name, ip_address) had arrived.

    Rows of one delivery file share ``received_at``, so the newest update per
    group and delivery is aggregated first; the running maximum over earlier
    deliveries then runs over one row per group and file, not per row.
    """
    keys = ["name", "ip_address"]
    rows = rapid.where(F.col("ip_address").isNotNull() & F.col("updated_at").isNotNull())
    per_delivery = rows.groupBy(*keys, "received_at").agg(F.max("updated_at").alias("__newest"))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', received_at)"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = per_delivery.select(*keys, "received_at", F.max("__newest").over(earlier).alias("newest_seen"))
    late = rows.join(seen, keys + ["received_at"]).where(F.col("newest_seen") > F.col("updated_at"))
    return late.select(
        "source_file",
        "received_at",
        "name",
        "ip_address",
        "updated_at",
        "newest_seen",
        F.datediff("newest_seen", "updated_at").alias("lag_days"),
    )


def late_rapid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rapid rows received after a newer update of the same (name, ip_address)."""
    conformed = conform_feed(raw_feed(spark, data_dir, "rapid"), "rapid")
    return late_rows(staged_rows(conformed, "rapid", keep=("source_file", "received_at")))


# --- links -------------------------------------------------------------------------


def _link_inputs(spark: SparkSession, data_dir: str):
    s = Stages(spark, data_dir, COMPAT)
    r = C.link_side(s.deduped, "rapid")
    c = C.link_side(s.feeds["crm"], "crm")
    a = C.link_side(s.feeds["acme"], "acme")
    return s, {"rapid_crm": (r, c), "acme": (a, s.rapid_crm)}


def _pairs(p: str = "p", o: str = "o") -> Column:
    """Matching pairs over the groups of ``matched_groups``, from one count of each side."""
    return F.coalesce(F.sum(F.col("sign") * F.col(p) * F.col(o)), F.lit(0)).cast("long")


def match_breakdown(preferred: DataFrame, other: DataFrame) -> DataFrame:
    """Matching pairs by the clauses of the rule that held: names equal or a wildcard;
    company names, domains or both equal."""
    one = {"p": F.lit(1)}, {"o": F.lit(1)}
    clause = F.when(F.col("wildcards")[0] == "equal", "equal").otherwise("wildcard").alias("name_clause")
    n = F.col("p") * F.col("o")
    agree = lambda *columns: F.coalesce(F.sum(F.when(F.col("agree") == F.array(*map(F.lit, columns)), n)), F.lit(0))
    both = agree("company_name", "company_domain")
    wide = matched_groups(preferred, other, *one).groupBy(clause).agg(
        both.alias("both"), (agree("company_name") - both).alias("name"), (agree("company_domain") - both).alias("domain")
    )
    entries = [F.struct(F.lit(c).alias("company_clause"), F.col(c).alias("pairs")) for c in ("both", "name", "domain")]
    return _unpivot(wide, ["name_clause"], entries).where(F.col("pairs") > 0)


def link_match_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs of both links by which clauses of the rule held."""
    _, links = _link_inputs(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [match_breakdown(p, o).select(F.lit(name).alias("link"), "*") for name, (p, o) in links.items()],
    )


def fanout_keys(rapid: DataFrame, crm: DataFrame) -> DataFrame:
    """Emails with two or more matching pairs, and their rows on both sides."""
    pairs = matched_groups(rapid, crm, {"p": F.lit(1)}, {"o": F.lit(1)}).groupBy("email_address").agg(
        _pairs().alias("pairs")
    ).where(F.col("pairs") >= 2)
    rapid_rows = rapid.groupBy("email_address").agg(F.count(F.lit(1)).alias("rapid_rows"))
    crm_rows = crm.groupBy("email_address").agg(F.count(F.lit(1)).alias("crm_rows"))
    return pairs.join(rapid_rows, "email_address").join(crm_rows, "email_address").select(
        "email_address", "rapid_rows", "crm_rows", "pairs"
    )


def link_fanout_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails with two or more matching pairs in the rapid-crm link."""
    s = Stages(spark, data_dir, COMPAT)
    return fanout_keys(C.link_side(s.deduped, "rapid"), C.link_side(s.feeds["crm"], "crm"))


def unmatched_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per side of both links: rows, rows matching nothing, and those with no email."""
    _, links = _link_inputs(spark, data_dir)
    sides = {"rapid_crm": ("rapid", "crm"), "acme": ("acme", "linked")}
    parts = []
    for name, (p, o) in links.items():
        p_alone, o_alone = unmatched_rows(p, o)
        for side, all_rows, alone, email in (
            (sides[name][0], p, p_alone, "__p_email_address"),
            (sides[name][1], o, o_alone, "__o_email_address"),
        ):
            tagged = all_rows.select(F.lit(1).alias("r"), F.lit(0).alias("u"), F.lit(0).alias("e")).unionByName(
                alone.select(F.lit(0).alias("r"), F.lit(1).alias("u"), F.col(email).isNull().cast("int").alias("e"))
            )
            parts.append(
                tagged.agg(
                    F.lit(name).alias("link"),
                    F.lit(side).alias("side"),
                    F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rows"),
                    F.coalesce(F.sum("u"), F.lit(0)).cast("long").alias("unmatched"),
                    F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("unmatched_null_email"),
                )
            )
    return reduce(DataFrame.unionByName, parts)


def feed_email_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct emails by the exact set of feeds they appear in."""
    feeds = staged_feeds(spark, data_dir)
    tagged = reduce(
        DataFrame.unionByName,
        [
            feeds[f].where(F.col("email_address").isNotNull()).select(
                "email_address", *[F.lit(g == f).alias(f"in_{g}") for g in ("crm", "acme", "rapid")]
            )
            for f in FEEDS
        ],
    )
    per_email = tagged.groupBy("email_address").agg(*[F.max(f"in_{g}").alias(f"in_{g}") for g in ("crm", "acme", "rapid")])
    return per_email.groupBy("in_crm", "in_acme", "in_rapid").agg(F.count(F.lit(1)).alias("emails"))


def sentinel_overrides(preferred: DataFrame, other: DataFrame) -> DataFrame:
    """Per shared column, the matching pairs where the preferred side's 'N/A' beat a real value."""
    flag = lambda cond: F.coalesce(cond, F.lit(False)).cast("int")
    groups = matched_groups(
        preferred,
        other,
        {f"p_{c}": flag(F.col(c) == SENTINEL) for c in SHARED},
        {f"o_{c}": flag(F.col(c) != SENTINEL) for c in SHARED},
    )
    wide = groups.agg(*[_pairs(f"p_{c}", f"o_{c}").alias(c) for c in SHARED])
    return _unpivot(wide, [], [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("pairs")) for c in SHARED])


def sentinel_override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched pairs where the preferred side's 'N/A' beat a real value, per link and column."""
    _, links = _link_inputs(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [sentinel_overrides(p, o).select(F.lit(name).alias("link"), "*") for name, (p, o) in links.items()],
    )


def link_side_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the all-feeds link by which feeds contributed to them."""
    s = Stages(spark, data_dir, COMPAT)
    feeds = {"crm": s.feeds["crm"], "rapid": s.deduped, "acme": s.feeds["acme"]}
    linked = link_fold([C.link_side(df, f).withColumn(f"has_{f}", F.lit(True)) for f, df in feeds.items()])
    flags = [F.coalesce(F.col(f), F.lit(False)).alias(f) for f in ("has_rapid", "has_crm", "has_acme")]
    return linked.select(*flags).groupBy("has_rapid", "has_crm", "has_acme").agg(F.count(F.lit(1)).alias("rows"))


# --- enrichment and merge ------------------------------------------------------------


def enrichment_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company attribute: sentinel cells filled, valid values overwritten, and
    changed rows of the 'N/A' company."""
    s = Stages(spark, data_dir, COMPAT)
    before = s.filled.select("*", *[F.col(a).alias(f"__before_{a}") for a in COMPANY_ATTRIBUTES])
    after = enrich(before, s.donors)
    aggs, entries = [], []
    for i, a in enumerate(COMPANY_ATTRIBUTES):
        old, new, sentinel = F.col(f"__before_{a}"), F.col(a), F.lit(ATTRIBUTE_SENTINELS[a])
        changed = ~old.eqNullSafe(new)
        aggs += [
            _count_if((old == sentinel) & (new != sentinel)).alias(f"f{i}"),
            _count_if((old != sentinel) & changed).alias(f"o{i}"),
            _count_if(changed & (F.col("company_name") == SENTINEL)).alias(f"n{i}"),
        ]
        entries.append(
            F.struct(
                F.lit(a).alias("attribute"),
                F.coalesce(F.col(f"f{i}"), F.lit(0)).cast("long").alias("filled"),
                F.coalesce(F.col(f"o{i}"), F.lit(0)).cast("long").alias("overwritten"),
                F.coalesce(F.col(f"n{i}"), F.lit(0)).cast("long").alias("na_company"),
            )
        )
    return _unpivot(after.agg(*aggs), [], entries)


def merge_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many enriched rows collapse into each merged contact, as a size distribution."""
    enriched = Stages(spark, data_dir, COMPAT).enriched
    sentinel = (F.col("name") == SENTINEL) | (F.col("phone_number") == SENTINEL)
    groups = enriched.groupBy("name", "phone_number").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.groupBy("group_size").agg(F.count(F.lit(1)).alias("groups"), _count_if(sentinel).alias("sentinel_groups"))


def text_order_survivors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge groups whose text-compared survivor is not chronologically the latest."""
    enriched = Stages(spark, data_dir, COMPAT).enriched
    order = F.struct(text_recency("updated_at"), *CONTACT_COLUMNS)
    groups = enriched.groupBy("name", "phone_number").agg(
        F.max_by("updated_at", order).alias("survivor_updated_at"),
        F.max("updated_at").alias("latest_updated_at"),
        F.count(F.lit(1)).alias("rows"),
    )
    return groups.where(F.col("survivor_updated_at") < F.col("latest_updated_at"))


def sentinel_merge_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge groups keyed by the sentinel that hold two or more rows."""
    enriched = Stages(spark, data_dir, COMPAT).enriched
    keyed = enriched.where((F.col("name") == SENTINEL) | (F.col("phone_number") == SENTINEL))
    return (
        keyed.groupBy("name", "phone_number")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct(F.when(F.col("email_address") != SENTINEL, F.col("email_address"))).alias("distinct_emails"),
            F.countDistinct(F.when(F.col("company_name") != SENTINEL, F.col("company_name"))).alias("distinct_companies"),
        )
        .where(F.col("rows") >= 2)
    )


# --- consolidated output -----------------------------------------------------------


def do_not_call_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails a rapid row marks do-not-call ('true' in any case) whose consolidated
    contacts do not carry the flag."""
    flagged = (
        staged_feeds(spark, data_dir, CORRECTED)["rapid"]
        .where(F.col("do_not_call") & F.col("email_address").isNotNull())
        .groupBy("email_address")
        .agg(F.count(F.lit(1)).alias("flagged_rows"))
    )
    contacts = Stages(spark, data_dir, COMPAT).merged
    per_email = contacts.groupBy("email_address").agg(F.max("do_not_call").alias("__flag"))
    joined = flagged.join(per_email, "email_address", "left")
    return joined.where(~F.coalesce(F.col("__flag"), F.lit(False))).select(
        "email_address", "flagged_rows", F.col("__flag").isNotNull().alias("in_output")
    )


def do_not_call_suppression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suppression list from the corrected consolidation: one row per (email, phone)
    of opted-out contacts, with their sorted names."""
    contacts = Stages(spark, data_dir, CORRECTED).merged
    opted = contacts.where(
        F.col("do_not_call") & ~((F.col("email_address") == SENTINEL) & (F.col("phone_number") == SENTINEL))
    )
    return opted.groupBy("email_address", "phone_number").agg(
        F.count(F.lit(1)).alias("contacts"), F.array_sort(F.collect_set("name")).alias("names")
    )


def company_contact_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company: contacts, reachable by email, opted out, countries and last update."""
    contacts = Stages(spark, data_dir, COMPAT).merged
    return contacts.groupBy("company_name").agg(
        F.count(F.lit(1)).alias("contacts"),
        _count_if(F.col("email_address") != SENTINEL).alias("with_email"),
        _count_if(F.col("do_not_call")).alias("opted_out"),
        F.countDistinct(F.when(F.col("country") != SENTINEL, F.col("country"))).alias("countries"),
        F.max("updated_at").alias("latest_update"),
    )


def contacts_by_country_industry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidated contacts and companies per country and industry."""
    contacts = Stages(spark, data_dir, COMPAT).merged
    return contacts.groupBy("country", "company_industry").agg(
        F.count(F.lit(1)).alias("contacts"), F.countDistinct("company_name").alias("companies")
    )
