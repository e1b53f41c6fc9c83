"""Independent SQL statements of what the jobs compute, for checking them.

Each constant is one DuckDB query over the landing tables registered as views
under their own names (``crm_feed``, ``acme_feed``, ``rapid_feed``,
``feed_files``, ``refresh_runs``).  They are written in another form than the
Spark jobs (window functions where the jobs aggregate, full outer joins where
the jobs split the link), so agreement between the two is evidence for both.
"""

from __future__ import annotations

from unicontact.schemas import (
    CONTACT_COLUMNS,
    DATE_COLUMNS,
    FEED_COLUMNS,
    FLAG_COLUMNS,
    INT_COLUMNS,
    NULL_TOKENS,
)

_TOKENS = "(" + ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS) + ")"
_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}'"
_INT = "'-?[0-9]+'"


def _tok(c: str) -> str:
    return f"(CASE WHEN {c} IN {_TOKENS} THEN NULL ELSE {c} END)"


def _date(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, {_ISO}) THEN CAST(try_strptime({v}, '%Y-%m-%d') AS DATE) END)"


def _int(v: str) -> str:
    return f"(CASE WHEN regexp_full_match({v}, {_INT}) THEN TRY_CAST({v} AS INTEGER) END)"


def loaded_feed_cte(feed: str, any_case: bool = False, keep=(), alias: str | None = None) -> str:
    """CTE ``<alias>_ok`` (alias defaults to the feed): the rows of the feed that
    load, typed as staged, plus the ``keep`` columns."""
    alias = alias or feed
    norm, checks, typed = [], [], []
    for c in FEED_COLUMNS[feed]:
        v = _tok(c)
        if c == "name":
            norm.append(f"coalesce({v}, 'N/A') AS {c}")
        elif c == "phone_number":
            norm.append(f"(CASE WHEN starts_with({v}, '-') THEN 'N/A' ELSE {v} END) AS {c}")
        else:
            norm.append(f"{v} AS {c}")
        if c in DATE_COLUMNS:
            typed.append(f"{_date(c)} AS {c}")
            checks.append(f"({c} IS NULL OR {_date(c)} IS NOT NULL)")
        elif c in INT_COLUMNS:
            typed.append(f"{_int(c)} AS {c}")
            checks.append(f"({c} IS NULL OR {_int(c)} IS NOT NULL)")
        elif c in FLAG_COLUMNS:
            test = f"lower({c}) = 'true'" if any_case else f"{c} = 'TRUE'"
            typed.append(f"(CASE WHEN {c} IS NULL THEN NULL ELSE {test} END) AS {c}")
        else:
            typed.append(c)
            checks.append(f"({c} IS NULL OR length({c}) <= 255)")
    extra = "".join(f", {k}" for k in keep)
    return (
        f"{alias}_norm AS (SELECT {', '.join(norm)}{extra} FROM {feed}_feed),\n"
        f"{alias}_ok AS (SELECT {', '.join(typed)}{extra} FROM {alias}_norm WHERE {' AND '.join(checks)})"
    )


def _key(c: str, collated: bool) -> str:
    return f"lower(rtrim({c}))" if collated else c


_RAPID_OUT = "name, email_address, phone_number, title, company_name, company_domain, ip_address, intent_signals, do_not_call"


def dedupe_cte(corrected: bool = False, collated: bool = False) -> str:
    """CTE ``dedup``: the latest rapid rows per (name, ip_address)."""
    n, ip = _key("name", collated), _key("ip_address", collated)
    windowed = (
        f"SELECT *, max(updated_at) OVER w AS mx, min(created_at) OVER w AS mn FROM rapid_ok {{where}} "
        f"WINDOW w AS (PARTITION BY {n}, {ip})"
    )
    if not corrected:
        return (
            f"dedup AS (SELECT {_RAPID_OUT}, mn AS created_at, updated_at FROM ({windowed.format(where='')}) "
            f"WHERE ip_address IS NOT NULL AND updated_at = mx)"
        )
    grouped = windowed.format(where="WHERE ip_address IS NOT NULL AND name <> 'N/A'")
    return (
        f"dedup AS (SELECT {_RAPID_OUT}, created_at, updated_at FROM rapid_ok WHERE ip_address IS NULL OR name = 'N/A' "
        f"UNION ALL SELECT {_RAPID_OUT}, CASE WHEN mx IS NULL THEN created_at ELSE mn END AS created_at, updated_at "
        f"FROM ({grouped}) WHERE mx IS NULL OR updated_at = mx)"
    )


_SHARED = ("name", "email_address", "phone_number", "title", "company_name", "company_domain")


def _merge(p: str, o: str, c: str, corrected: bool) -> str:
    if not corrected:
        return f"COALESCE({p}.{c}, {o}.{c}) AS {c}"
    return (
        f"COALESCE(CASE WHEN {p}.{c} <> 'N/A' THEN {p}.{c} END, CASE WHEN {o}.{c} <> 'N/A' THEN {o}.{c} END, "
        f"{p}.{c}, {o}.{c}) AS {c}"
    )


def _rule(p: str, o: str, collated: bool) -> str:
    k = lambda t, c: _key(f"{t}.{c}", collated)
    na = _key("'N/A'", collated)
    return (
        f"{k(p, 'email_address')} = {k(o, 'email_address')} AND ({k(p, 'name')} = {k(o, 'name')} OR "
        f"{k(p, 'name')} = {na} OR {k(o, 'name')} = {na}) AND ({k(p, 'company_name')} = {k(o, 'company_name')} "
        f"OR {k(p, 'company_domain')} = {k(o, 'company_domain')})"
    )


def link_ctes(corrected: bool = False, collated: bool = False) -> str:
    """CTEs ``rc`` (rapid-crm link) and ``linked`` (acme with rc)."""
    rc_shared = ", ".join(_merge("r", "c", c, corrected) for c in _SHARED)
    all_shared = ", ".join(_merge("a", "l", c, corrected) for c in _SHARED)
    return (
        f"rc AS (SELECT {rc_shared}, r.ip_address, r.intent_signals, r.do_not_call, c.favorite_color, "
        f"r.updated_at AS ru, r.created_at AS rc, c.updated_at AS cu, c.created_at AS cc "
        f"FROM dedup r FULL OUTER JOIN crm_ok c ON {_rule('r', 'c', collated)}),\n"
        f"linked AS (SELECT {all_shared}, a.company_industry, a.company_employees, a.company_revenue, a.country, "
        f"l.ip_address, l.intent_signals, l.do_not_call, l.favorite_color, a.updated_at AS au, a.created_at AS ac, "
        f"l.ru, l.rc, l.cu, l.cc FROM acme_ok a FULL OUTER JOIN rc l ON {_rule('a', 'l', collated)})"
    )


_CANON_ASC = ", ".join(f"{c} ASC NULLS FIRST" for c in CONTACT_COLUMNS)
_CANON_DESC = ", ".join(f"{c} DESC NULLS LAST" for c in CONTACT_COLUMNS)
_ATTRS = ("country", "company_revenue", "company_employees", "company_industry")
_COMPLETE = "country <> 'N/A' AND company_revenue <> -1 AND company_employees <> -1 AND company_industry <> 'N/A'"


def contact_ctes(corrected: bool = False, collated: bool = False) -> str:
    """CTEs ``combined``, ``filled``, ``donors``, ``enriched`` and ``merged``."""
    defaults = []
    for c in CONTACT_COLUMNS:
        if c in ("created_at", "updated_at"):
            continue
        if c in ("company_revenue", "company_employees"):
            defaults.append(f"coalesce({c}, -1) AS {c}")
        elif c == "do_not_call":
            defaults.append(f"coalesce({c}, false) AS {c}")
        elif c == "intent_signals":
            defaults.append(f"coalesce({c}, '\"[]\"') AS {c}")
        else:
            defaults.append(f"coalesce({c}, 'N/A') AS {c}")
    plain = ", ".join(c for c in CONTACT_COLUMNS if c not in ("created_at", "updated_at"))
    donor_order = ("lower(rtrim(name)) ASC NULLS FIRST, " if collated else "") + _CANON_ASC
    donor_filter = " AND company_name <> 'N/A'" if corrected else ""
    if corrected:
        attr = lambda a, s: f"CASE WHEN d.company_name IS NOT NULL AND f.{a} = {s} THEN d.{a} ELSE f.{a} END AS {a}"
    else:
        attr = lambda a, s: f"CASE WHEN d.company_name IS NOT NULL THEN d.{a} ELSE f.{a} END AS {a}"
    sentinels = {"country": "'N/A'", "company_revenue": "-1", "company_employees": "-1", "company_industry": "'N/A'"}
    enriched_cols = ", ".join(attr(c, sentinels[c]) if c in _ATTRS else f"f.{c}" for c in CONTACT_COLUMNS)
    if corrected:
        merged = (
            f"merged AS (SELECT * FROM enriched WHERE name = 'N/A' OR phone_number = 'N/A' UNION ALL "
            f"SELECT {', '.join('mn AS created_at' if c == 'created_at' else c for c in CONTACT_COLUMNS)} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY name, phone_number ORDER BY updated_at DESC NULLS LAST, {_CANON_DESC}) AS rn, "
            f"min(created_at) OVER (PARTITION BY name, phone_number) AS mn FROM enriched "
            f"WHERE name <> 'N/A' AND phone_number <> 'N/A') WHERE rn = 1)"
        )
    else:
        merged = (
            f"merged AS (SELECT {', '.join(CONTACT_COLUMNS)} FROM ("
            f"SELECT *, row_number() OVER (PARTITION BY name, phone_number ORDER BY "
            f"coalesce(strftime(updated_at, '%m/%d/%y'), '//A/A') DESC, {_CANON_DESC}) AS rn FROM enriched) WHERE rn = 1)"
        )
    return (
        f"combined AS (SELECT {plain}, least(rc, ac, cc) AS created_at, greatest(ru, au, cu) AS updated_at FROM linked),\n"
        f"filled AS (SELECT {', '.join(defaults)}, created_at, updated_at FROM combined),\n"
        f"donors AS (SELECT company_name, {', '.join(_ATTRS)} FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY company_name ORDER BY {donor_order}) AS rn FROM filled WHERE {_COMPLETE}{donor_filter}) WHERE rn = 1),\n"
        f"enriched AS (SELECT {enriched_cols} FROM filled f LEFT JOIN donors d ON f.company_name = d.company_name),\n"
        f"{merged}"
    )


def pipeline_ctes(corrected: bool = False, collated: bool = False) -> str:
    """Every CTE from the landing tables to the merged contacts."""
    return ",\n".join(
        [
            loaded_feed_cte("rapid", any_case=corrected),
            loaded_feed_cte("crm"),
            loaded_feed_cte("acme"),
            dedupe_cte(corrected, collated),
            link_ctes(corrected, collated),
            contact_ctes(corrected, collated),
        ]
    )


def _numbered(order: str) -> str:
    return f"SELECT row_number() OVER (ORDER BY {order}) - 1 AS contact_id, {', '.join(CONTACT_COLUMNS)} FROM merged"


_COMPAT = pipeline_ctes()
_CORRECTED = pipeline_ctes(corrected=True)
_COLLATED = pipeline_ctes(collated=True)

LOADED_CRM_SQL = f"WITH {loaded_feed_cte('crm')} SELECT * FROM crm_ok"
LOADED_ACME_SQL = f"WITH {loaded_feed_cte('acme')} SELECT * FROM acme_ok"
LOADED_RAPID_SQL = f"WITH {loaded_feed_cte('rapid')} SELECT * FROM rapid_ok"

GROUP_DATE_BOUNDS_SQL = (
    f"WITH {loaded_feed_cte('rapid')} SELECT name, ip_address, min(created_at) AS created_at, "
    f"max(updated_at) AS updated_at FROM rapid_ok GROUP BY name, ip_address"
)
DEDUPE_RAPID_LATEST_SQL = f"WITH {loaded_feed_cte('rapid')}, {dedupe_cte()} SELECT * FROM dedup"
DEDUPE_RAPID_LATEST_CORRECTED_SQL = (
    f"WITH {loaded_feed_cte('rapid', any_case=True)}, {dedupe_cte(corrected=True)} SELECT * FROM dedup"
)
LINK_RAPID_CRM_SQL = f"WITH {_COMPAT} SELECT * FROM rc"
LINK_RAPID_CRM_CORRECTED_SQL = f"WITH {_CORRECTED} SELECT * FROM rc"
LINK_ALL_FEEDS_SQL = f"WITH {_COMPAT} SELECT * FROM linked"
LINK_ALL_FEEDS_CORRECTED_SQL = f"WITH {_CORRECTED} SELECT * FROM linked"
COMBINED_CONTACTS_SQL = f"WITH {_COMPAT} SELECT * FROM combined"
FILLED_CONTACTS_SQL = f"WITH {_COMPAT} SELECT * FROM filled"
COMPLETE_COMPANY_ROWS_SQL = f"WITH {_COMPAT} SELECT * FROM filled WHERE {_COMPLETE}"
COMPANY_DONORS_SQL = f"WITH {_COMPAT} SELECT * FROM donors"
COMPANY_DONORS_CORRECTED_SQL = f"WITH {_CORRECTED} SELECT * FROM donors"
ENRICHED_CONTACTS_SQL = f"WITH {_COMPAT} SELECT * FROM enriched"
ENRICHED_CONTACTS_CORRECTED_SQL = f"WITH {_CORRECTED} SELECT * FROM enriched"
MERGED_CONTACTS_SQL = f"WITH {_COMPAT} SELECT * FROM merged"
MERGED_CONTACTS_CORRECTED_SQL = f"WITH {_CORRECTED} SELECT * FROM merged"
LATEST_UPDATE_TEXT_SQL = (
    f"WITH {_COMPAT} SELECT name, phone_number, max(coalesce(strftime(updated_at, '%m/%d/%y'), '//A/A')) "
    f"AS latest_update FROM enriched GROUP BY name, phone_number"
)
EARLIEST_CREATION_SQL = (
    f"WITH {_COMPAT} SELECT name, phone_number, min(created_at) AS earliest_created_at FROM enriched "
    f"GROUP BY name, phone_number"
)
CONTACTS_SQL = f"WITH {_COMPAT} {_numbered(_CANON_ASC)}"
CONTACTS_CORRECTED_SQL = f"WITH {_CORRECTED} {_numbered(_CANON_ASC)}"
CONTACTS_COLLATED_SQL = f"WITH {_COLLATED} {_numbered('lower(rtrim(name)) ASC NULLS FIRST, ' + _CANON_ASC)}"
CONTACTS_IN_NAME_ORDER_SQL = (
    f"WITH {_COMPAT} SELECT row_number() OVER (ORDER BY {_CANON_ASC}) - 1 AS position, * FROM combined"
)
SHORT_DATE_TEXT_SQL = (
    f"WITH {loaded_feed_cte('rapid')} SELECT *, strftime(created_at, '%m/%d/%y') AS created_short, "
    f"strftime(updated_at, '%m/%d/%y') AS updated_short FROM rapid_ok"
)


# --- single load rules ------------------------------------------------------------


def _raw_columns(feed: str, replace: dict) -> str:
    extras = ["source_file"] + (["received_at"] if feed == "rapid" else [])
    return ", ".join(replace.get(c, c) + (f" AS {c}" if c in replace else "") for c in FEED_COLUMNS[feed] + tuple(extras))


NULL_TOKEN_NORMALISE_SQL = (
    "SELECT " + ", ".join(f"{_tok(c)} AS {c}" for c in FEED_COLUMNS["acme"] + ("source_file",)) + " FROM acme_feed"
)


def _type_report_sql(feed: str) -> str:
    typed, bad = [], []
    for c in FEED_COLUMNS[feed]:
        v = _tok(c)
        if c in DATE_COLUMNS:
            out = _date(v)
        elif c in INT_COLUMNS:
            out = _int(v)
        else:
            out = f"(CASE WHEN length({v}) <= 255 THEN {v} END)"
        typed.append(f"{out} AS {c}")
        bad.append(f"CASE WHEN {v} IS NOT NULL AND {out} IS NULL THEN '{c}' END")
    return (
        f"SELECT {', '.join(typed)}, source_file, list_filter([{', '.join(bad)}], lambda x: x IS NOT NULL) AS bad_columns "
        f"FROM {feed}_feed"
    )


CONFORM_FEED_TYPES_SQL = _type_report_sql("acme")
MISSING_NAME_SENTINEL_SQL = "SELECT " + _raw_columns("crm", {"name": f"coalesce({_tok('name')}, 'N/A')"}) + " FROM crm_feed"
INVALID_PHONE_SENTINEL_SQL = (
    "SELECT "
    + _raw_columns("crm", {"phone_number": f"(CASE WHEN starts_with({_tok('phone_number')}, '-') THEN 'N/A' ELSE {_tok('phone_number')} END)"})
    + " FROM crm_feed"
)
PARSE_DO_NOT_CALL_SQL = (
    "SELECT "
    + _raw_columns("rapid", {"do_not_call": f"(CASE WHEN {_tok('do_not_call')} IS NULL THEN NULL ELSE {_tok('do_not_call')} = 'TRUE' END)"})
    + " FROM rapid_feed"
)
PARSE_DO_NOT_CALL_ANY_CASE_SQL = (
    "SELECT "
    + _raw_columns("rapid", {"do_not_call": f"(CASE WHEN {_tok('do_not_call')} IS NULL THEN NULL ELSE lower({_tok('do_not_call')}) = 'true' END)"})
    + " FROM rapid_feed"
)

# --- audits -----------------------------------------------------------------------


def _profile_sql(feed: str) -> str:
    parts = []
    for c in FEED_COLUMNS[feed]:
        v = _tok(c)
        if c in DATE_COLUMNS:
            bad = f"{v} IS NOT NULL AND {_date(v)} IS NULL"
        elif c in INT_COLUMNS:
            bad = f"{v} IS NOT NULL AND {_int(v)} IS NULL"
        elif c == "do_not_call":
            bad = f"{v} IS NOT NULL AND {v} NOT IN ('TRUE', 'FALSE')"
        else:
            bad = "false"
        parts.append(
            f"SELECT '{feed}' AS feed, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {c} IN {_TOKENS}) AS tokens, count(*) FILTER (WHERE length({c}) > 255) AS over_255, "
            f"count(*) FILTER (WHERE {bad}) AS nonconforming FROM {feed}_feed"
        )
    return " UNION ALL ".join(parts)


FEED_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_sql(f) for f in ("crm", "acme", "rapid"))


def _failing_sql(feed: str) -> str:
    parts = []
    for c in FEED_COLUMNS[feed]:
        if c == "do_not_call":
            continue
        v = _tok(c)
        rules = []
        if c in DATE_COLUMNS:
            rules.append(("date", f"{_date('v')} IS NULL"))
        if c in INT_COLUMNS:
            rules.append(("integer", f"{_int('v')} IS NULL"))
        rules.append(("too_long", "length(v) > 255"))
        for reason, cond in rules:
            parts.append(
                f"SELECT '{feed}' AS feed, '{c}' AS column_name, v AS value, '{reason}' AS reason, count(*) AS rows "
                f"FROM (SELECT {v} AS v FROM {feed}_feed) WHERE v IS NOT NULL AND {cond} GROUP BY v"
            )
    return " UNION ALL ".join(parts)


NONCONFORMING_VALUES_SQL = " UNION ALL ".join(_failing_sql(f) for f in ("crm", "acme", "rapid"))

RAPID_DUPLICATE_GROUPS_SQL = (
    f"WITH {loaded_feed_cte('rapid')} SELECT name, ip_address, count(*) AS rows, "
    f"count(*) FILTER (WHERE updated_at = mx) AS latest_rows, count(DISTINCT email_address) AS distinct_emails, "
    f"max(updated_at) AS latest_update FROM (SELECT *, max(updated_at) OVER (PARTITION BY name, ip_address) AS mx "
    f"FROM rapid_ok WHERE ip_address IS NOT NULL) GROUP BY name, ip_address HAVING count(*) >= 2"
)

NAMELESS_IP_COLLISIONS_SQL = (
    f"WITH {loaded_feed_cte('rapid')} SELECT ip_address, count(*) AS nameless_rows, "
    f"count(DISTINCT email_address) AS distinct_emails FROM rapid_ok WHERE name = 'N/A' AND ip_address IS NOT NULL "
    f"GROUP BY ip_address HAVING count(DISTINCT email_address) >= 2"
)

DEDUP_DROPPED_ROWS_SQL = (
    f"WITH {loaded_feed_cte('rapid')}, w AS (SELECT *, max(updated_at) OVER (PARTITION BY name, ip_address) AS mx "
    f"FROM rapid_ok), r AS (SELECT CASE WHEN ip_address IS NULL THEN 'null_ip' WHEN updated_at IS NULL THEN 'null_updated' "
    f"WHEN updated_at < mx THEN 'older' END AS reason FROM w) SELECT v.reason, count(r.reason) AS rows "
    f"FROM (VALUES ('null_ip'), ('null_updated'), ('older')) v(reason) LEFT JOIN r ON v.reason = r.reason GROUP BY v.reason"
)

LATE_RAPID_ROWS_SQL = (
    f"WITH {loaded_feed_cte('rapid', keep=('source_file', 'received_at'))}, "
    f"t AS (SELECT * FROM rapid_ok WHERE ip_address IS NOT NULL AND updated_at IS NOT NULL), "
    f"s AS (SELECT t.*, (SELECT max(e.updated_at) FROM t e WHERE e.name = t.name AND e.ip_address = t.ip_address "
    f"AND e.received_at < t.received_at) AS newest_seen FROM t) "
    f"SELECT source_file, received_at, name, ip_address, updated_at, newest_seen, "
    f"CAST(newest_seen - updated_at AS INTEGER) AS lag_days FROM s WHERE newest_seen > updated_at"
)

_PAIRS = {
    "rapid_crm": "dedup p JOIN crm_ok o ON " + _rule("p", "o", False),
    "acme": "acme_ok p JOIN rc o ON " + _rule("p", "o", False),
}

LINK_MATCH_BREAKDOWN_SQL = f"WITH {_COMPAT} " + " UNION ALL ".join(
    f"SELECT '{name}' AS link, CASE WHEN p.name = o.name THEN 'equal' ELSE 'wildcard' END AS name_clause, "
    f"CASE WHEN p.company_name = o.company_name AND p.company_domain = o.company_domain THEN 'both' "
    f"WHEN p.company_name = o.company_name THEN 'name' ELSE 'domain' END AS company_clause, count(*) AS pairs "
    f"FROM {pairs} GROUP BY ALL"
    for name, pairs in _PAIRS.items()
)

LINK_FANOUT_KEYS_SQL = (
    f"WITH {_COMPAT}, f AS (SELECT p.email_address, count(*) AS pairs FROM {_PAIRS['rapid_crm']} GROUP BY 1 "
    f"HAVING count(*) >= 2) SELECT f.email_address, (SELECT count(*) FROM dedup d WHERE d.email_address = f.email_address) "
    f"AS rapid_rows, (SELECT count(*) FROM crm_ok c WHERE c.email_address = f.email_address) AS crm_rows, f.pairs FROM f"
)


def _unmatched_sql(link: str, side: str, table: str, other: str, p_first: bool) -> str:
    rule = _rule("x", "y", False) if p_first else _rule("y", "x", False)
    return (
        f"SELECT '{link}' AS link, '{side}' AS side, count(*) AS rows, count(*) FILTER (WHERE NOT m) AS unmatched, "
        f"count(*) FILTER (WHERE NOT m AND email_address IS NULL) AS unmatched_null_email FROM "
        f"(SELECT x.email_address, EXISTS (SELECT 1 FROM {other} y WHERE {rule}) AS m FROM {table} x)"
    )


UNMATCHED_FEED_ROWS_SQL = f"WITH {_COMPAT} " + " UNION ALL ".join(
    [
        _unmatched_sql("rapid_crm", "rapid", "dedup", "crm_ok", True),
        _unmatched_sql("rapid_crm", "crm", "crm_ok", "dedup", False),
        _unmatched_sql("acme", "acme", "acme_ok", "rc", True),
        _unmatched_sql("acme", "linked", "rc", "acme_ok", False),
    ]
)

FEED_EMAIL_OVERLAP_SQL = (
    f"WITH {loaded_feed_cte('rapid')}, {loaded_feed_cte('crm')}, {loaded_feed_cte('acme')}, "
    f"e AS (SELECT email_address, 'crm' AS f FROM crm_ok UNION ALL SELECT email_address, 'acme' FROM acme_ok "
    f"UNION ALL SELECT email_address, 'rapid' FROM rapid_ok), g AS (SELECT email_address, bool_or(f = 'crm') AS in_crm, "
    f"bool_or(f = 'acme') AS in_acme, bool_or(f = 'rapid') AS in_rapid FROM e WHERE email_address IS NOT NULL GROUP BY 1) "
    f"SELECT in_crm, in_acme, in_rapid, count(*) AS emails FROM g GROUP BY ALL"
)

SENTINEL_OVERRIDE_AUDIT_SQL = f"WITH {_COMPAT} " + " UNION ALL ".join(
    f"SELECT '{name}' AS link, '{c}' AS column_name, count(*) FILTER (WHERE p.{c} = 'N/A' AND o.{c} IS NOT NULL "
    f"AND o.{c} <> 'N/A') AS pairs FROM {pairs}"
    for name, pairs in _PAIRS.items()
    for c in _SHARED
)

LINK_SIDE_COMBINATIONS_SQL = (
    f"WITH {_COMPAT}, rcx AS (SELECT r.hr, c.hc, COALESCE(r.name, c.name) AS name, COALESCE(r.email_address, c.email_address) "
    f"AS email_address, COALESCE(r.company_name, c.company_name) AS company_name, COALESCE(r.company_domain, c.company_domain) "
    f"AS company_domain FROM (SELECT *, true AS hr FROM dedup) r FULL OUTER JOIN (SELECT *, true AS hc FROM crm_ok) c "
    f"ON {_rule('r', 'c', False)}) SELECT coalesce(l.hr, false) AS has_rapid, coalesce(l.hc, false) AS has_crm, "
    f"coalesce(a.ha, false) AS has_acme, count(*) AS rows FROM (SELECT *, true AS ha FROM acme_ok) a FULL OUTER JOIN rcx l "
    f"ON {_rule('a', 'l', False)} GROUP BY ALL"
)


def _overwrites_sql() -> str:
    sentinels = {"country": "'N/A'", "company_revenue": "-1", "company_employees": "-1", "company_industry": "'N/A'"}
    parts = []
    for a, s in sentinels.items():
        parts.append(
            f"SELECT '{a}' AS attribute, count(*) FILTER (WHERE old = {s} AND new <> {s}) AS filled, "
            f"count(*) FILTER (WHERE old <> {s} AND new IS DISTINCT FROM old) AS overwritten, "
            f"count(*) FILTER (WHERE new IS DISTINCT FROM old AND company_name = 'N/A') AS na_company FROM "
            f"(SELECT f.company_name, f.{a} AS old, CASE WHEN d.company_name IS NOT NULL THEN d.{a} ELSE f.{a} END AS new "
            f"FROM filled f LEFT JOIN donors d ON f.company_name = d.company_name)"
        )
    return f"WITH {_COMPAT} " + " UNION ALL ".join(parts)


ENRICHMENT_OVERWRITES_SQL = _overwrites_sql()

MERGE_GROUP_SIZES_SQL = (
    f"WITH {_COMPAT} SELECT group_size, count(*) AS groups, count(*) FILTER (WHERE s) AS sentinel_groups FROM "
    f"(SELECT count(*) AS group_size, bool_or(name = 'N/A' OR phone_number = 'N/A') AS s FROM enriched "
    f"GROUP BY name, phone_number) GROUP BY group_size"
)

TEXT_ORDER_SURVIVORS_SQL = (
    f"WITH {_COMPAT} SELECT m.name, m.phone_number, m.updated_at AS survivor_updated_at, g.latest AS latest_updated_at, "
    f"g.rows FROM merged m JOIN (SELECT name, phone_number, max(updated_at) AS latest, count(*) AS rows FROM enriched "
    f"GROUP BY 1, 2) g ON m.name = g.name AND m.phone_number = g.phone_number WHERE m.updated_at < g.latest"
)

SENTINEL_MERGE_GROUPS_SQL = (
    f"WITH {_COMPAT} SELECT name, phone_number, count(*) AS rows, count(DISTINCT email_address) FILTER "
    f"(WHERE email_address <> 'N/A') AS distinct_emails, count(DISTINCT company_name) FILTER (WHERE company_name <> 'N/A') "
    f"AS distinct_companies FROM enriched WHERE name = 'N/A' OR phone_number = 'N/A' GROUP BY 1, 2 HAVING count(*) >= 2"
)

DO_NOT_CALL_LOST_SQL = (
    f"WITH {_COMPAT}, {loaded_feed_cte('rapid', any_case=True, alias='flagged')}, "
    f"f AS (SELECT email_address, count(*) AS flagged_rows FROM flagged_ok WHERE do_not_call AND email_address IS NOT NULL "
    f"GROUP BY 1), o AS (SELECT email_address, bool_or(do_not_call) AS flag FROM merged GROUP BY 1) "
    f"SELECT f.email_address, f.flagged_rows, o.flag IS NOT NULL AS in_output FROM f LEFT JOIN o "
    f"ON f.email_address = o.email_address WHERE NOT coalesce(o.flag, false)"
)

DO_NOT_CALL_SUPPRESSION_SQL = (
    f"WITH {_CORRECTED} SELECT email_address, phone_number, count(*) AS contacts, list_sort(list_distinct(list(name))) "
    f"AS names FROM merged WHERE do_not_call AND NOT (email_address = 'N/A' AND phone_number = 'N/A') GROUP BY 1, 2"
)

COMPANY_CONTACT_ROLLUP_SQL = (
    f"WITH {_COMPAT} SELECT company_name, count(*) AS contacts, count(*) FILTER (WHERE email_address <> 'N/A') AS with_email, "
    f"count(*) FILTER (WHERE do_not_call) AS opted_out, count(DISTINCT country) FILTER (WHERE country <> 'N/A') AS countries, "
    f"max(updated_at) AS latest_update FROM merged GROUP BY 1"
)

CONTACTS_BY_COUNTRY_INDUSTRY_SQL = (
    f"WITH {_COMPAT} SELECT country, company_industry, count(*) AS contacts, count(DISTINCT company_name) AS companies "
    f"FROM merged GROUP BY 1, 2"
)

# --- poll log and load runs -----------------------------------------------------------

_OBSERVED = (
    "obs AS (SELECT DISTINCT * FROM feed_files), "
    "cur AS (SELECT path, max(feed) AS feed, arg_max(modified_at, (poll_at, obs_id)) FILTER (WHERE modified_at IS NOT NULL) "
    "AS version, min(poll_at) AS first_seen, max(poll_at) FILTER (WHERE modified_at IS NOT NULL) AS last_seen, "
    "count(DISTINCT modified_at) AS versions FROM obs GROUP BY path)"
)

CURRENT_FILE_VERSIONS_SQL = f"WITH {_OBSERVED} SELECT feed, path, version, first_seen, last_seen, versions FROM cur"

DETECT_FEED_CHANGES_SQL = (
    "WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path, poll_at ORDER BY obs_id DESC) AS rn "
    "FROM feed_files WHERE modified_at IS NOT NULL) WHERE rn = 1), "
    "l AS (SELECT *, lag(modified_at) OVER (PARTITION BY path ORDER BY poll_at) AS previous_modified_at FROM o) "
    "SELECT feed, path, poll_at, previous_modified_at, modified_at, CASE WHEN previous_modified_at IS NULL THEN 'new' "
    "ELSE 'modified' END AS change FROM l WHERE previous_modified_at IS NULL OR previous_modified_at <> modified_at"
)

_COMMITTED = (
    "com AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY path ORDER BY finished_at DESC, run_id DESC) AS rn "
    "FROM refresh_runs WHERE status = 'committed') WHERE rn = 1)"
)

RESUME_AFTER_STOP_SQL = (
    f"WITH {_OBSERVED}, {_COMMITTED}, "
    "tries AS (SELECT path, file_modified_at, status FROM (SELECT *, row_number() OVER (PARTITION BY path, file_modified_at "
    "ORDER BY started_at DESC, run_id DESC) AS rn FROM refresh_runs) WHERE rn = 1) "
    "SELECT cur.feed, cur.path, cur.version AS observed_version, com.file_modified_at AS committed_version, "
    "tries.status AS last_status FROM cur LEFT JOIN com ON cur.path = com.path LEFT JOIN tries ON tries.path = cur.path "
    "AND tries.file_modified_at = cur.version WHERE cur.version IS NOT NULL AND (com.file_modified_at IS NULL OR "
    "com.file_modified_at <> cur.version)"
)

LOAD_RECONCILIATION_SQL = (
    f"WITH {_COMMITTED}, held AS (SELECT 'crm' AS feed, source_file, count(*) AS n FROM crm_feed GROUP BY 2 UNION ALL "
    "SELECT 'acme', source_file, count(*) FROM acme_feed GROUP BY 2 UNION ALL SELECT 'rapid', source_file, count(*) "
    "FROM rapid_feed GROUP BY 2) SELECT com.feed, com.path, com.run_id, com.file_modified_at, com.rows_loaded, "
    "coalesce(held.n, 0) AS rows_in_feed, coalesce(com.rows_loaded = coalesce(held.n, 0), false) AS matches FROM com "
    "LEFT JOIN held ON held.feed = com.feed AND held.source_file = com.path"
)


# --- quarantine and CSV text -----------------------------------------------------------


def _quarantine_sql(feed: str) -> str:
    checks = []
    for c in FEED_COLUMNS[feed]:
        v = _tok(c)
        if c in DATE_COLUMNS:
            checks.append((c, f"{v} IS NOT NULL AND {_date(v)} IS NULL"))
        elif c in INT_COLUMNS:
            checks.append((c, f"{v} IS NOT NULL AND {_int(v)} IS NULL"))
        elif c in FLAG_COLUMNS:
            continue
        elif c == "name":
            checks.append((c, f"length(coalesce({v}, 'N/A')) > 255"))
        elif c == "phone_number":
            checks.append((c, f"length(CASE WHEN starts_with({v}, '-') THEN 'N/A' ELSE {v} END) > 255"))
        else:
            checks.append((c, f"length({v}) > 255"))
    failed = "list_filter([" + ", ".join(f"CASE WHEN {cond} THEN '{c}' END" for c, cond in checks) + "], lambda x: x IS NOT NULL)"
    values = "[" + ", ".join(FEED_COLUMNS[feed]) + "]"
    return (
        f"SELECT * FROM (SELECT '{feed}' AS feed, source_file, {values} AS raw_values, {failed} AS failed_columns "
        f"FROM {feed}_feed) WHERE len(failed_columns) > 0"
    )


FEED_QUARANTINE_SQL = " UNION ALL ".join(_quarantine_sql(f) for f in ("crm", "acme", "rapid"))


def _csv_text(c: str) -> str:
    if c in ("created_at", "updated_at"):
        return f"coalesce(strftime({c}, '%Y-%m-%d'), 'N/A') AS {c}"
    if c == "do_not_call":
        return f"CASE WHEN {c} THEN 'true' ELSE 'false' END AS {c}"
    if c in ("company_revenue", "company_employees"):
        return f"CAST({c} AS VARCHAR) AS {c}"
    return c


CONTACTS_CSV_TEXT_SQL = (
    f"SELECT CAST(contact_id AS VARCHAR) AS contact_id, {', '.join(_csv_text(c) for c in CONTACT_COLUMNS)} "
    f"FROM ({CONTACTS_SQL})"
)

# --- people, publications and topics ----------------------------------------------

_STRINGS_ONLY = "len(list_filter(json_extract(intent_signals, '$[*]'), lambda x: json_type(x) <> 'VARCHAR')) = 0"
COMPANY_INTENT_BY_MONTH_SQL = (
    f"WITH {loaded_feed_cte('rapid')}, arrays AS (SELECT *, regexp_replace(trim(lower(company_domain)), '^www[.]', '') AS company "
    f"FROM rapid_ok WHERE company_domain IS NOT NULL AND email_address IS NOT NULL AND updated_at IS NOT NULL "
    f"AND CASE WHEN json_valid(intent_signals) THEN json_type(intent_signals) = 'ARRAY' AND {_STRINGS_ONLY} ELSE false END), "
    f"t AS (SELECT company, unnest(CAST(CAST(intent_signals AS JSON) AS VARCHAR[])) AS topic, CAST(date_trunc('month', updated_at) AS DATE) AS month, "
    f"trim(lower(email_address)) AS email FROM arrays), m AS (SELECT company, topic, month, count(DISTINCT email) AS people FROM t GROUP BY ALL) "
    f"SELECT m.*, coalesce(p.people, 0) AS previous_people FROM m LEFT JOIN m p ON p.company = m.company AND p.topic = m.topic "
    f"AND p.month = CAST(m.month - INTERVAL 1 MONTH AS DATE)"
)


def _contact_changes_sql() -> str:
    body = pipeline_ctes() + f", numbered AS ({_numbered(_CANON_ASC)})"
    earlier = (
        "crm_feed AS (SELECT * FROM crm_before), acme_feed AS (SELECT * FROM acme_before), "
        "rapid_feed AS (SELECT * FROM current_rapid WHERE received_at < TIMESTAMP '2024-04-01 00:00:00')"
    )
    values = [c for c in CONTACT_COLUMNS if c not in ("name", "phone_number")]
    differing = ", ".join(f"CASE WHEN o.{c} IS DISTINCT FROM n.{c} THEN '{c}' END" for c in values)
    shown = ", ".join(f"CASE WHEN n.contact_id IS NULL THEN o.{c} ELSE n.{c} END AS {c}" for c in CONTACT_COLUMNS)
    return (
        f"WITH current_rapid AS (SELECT * FROM rapid_feed), n AS (WITH {body} SELECT * FROM numbered), "
        f"o AS (WITH {earlier}, {body} SELECT * FROM numbered), "
        f"j AS (SELECT o.contact_id AS old_id, n.contact_id AS new_id, list_filter([{differing}], lambda x: x IS NOT NULL) AS diff, {shown} "
        f"FROM o FULL OUTER JOIN n ON o.name = n.name AND o.phone_number = n.phone_number) "
        f"SELECT CASE WHEN old_id IS NOT NULL THEN old_id ELSE (SELECT coalesce(max(contact_id), -1) FROM o) "
        f"+ row_number() OVER (PARTITION BY old_id IS NULL ORDER BY new_id) END AS contact_id, "
        f"CASE WHEN old_id IS NULL THEN 'added' WHEN new_id IS NULL THEN 'removed' ELSE 'changed' END AS change, "
        f"CASE WHEN old_id IS NULL OR new_id IS NULL THEN [] ELSE diff END AS changed_columns, {', '.join(CONTACT_COLUMNS)} "
        f"FROM j WHERE old_id IS NULL OR new_id IS NULL OR len(diff) > 0"
    )


CONTACT_CHANGES_SQL = _contact_changes_sql()
