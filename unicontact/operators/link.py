"""Rule-based record linkage of two feeds, and the fold that links many.

Two records match when their emails are equal, their names are equal or either
is the sentinel 'N/A', and their company names or company domains are equal.
Null equals nothing.  The link is a full outer join on that rule: every
matching pair gives a row, and every row that matches nothing stays alone.

Email equality is the join's equi-key, so the link is a sort-merge (or, for a
small side at run time, broadcast) join, never a nested loop.  The full outer
join is written as two left outer joins: one gives the pairs and the unmatched
rows of one side, the other, with its pairs left out, the unmatched rows of the
other side.  Adaptive execution can split the left side of both when a shared
mailbox is skewed, which it cannot do for a full outer join.  Each input is read
by both joins, so pass materialised inputs (a table or a checkpoint, as the
consolidation does) rather than a long lazy plan.  Both joins take the same rows of
the larger side, which are therefore shuffled once, and the second one only needs
the compared columns of the smaller side.  Rows with a null email match nothing; a
key of their own spreads them over all partitions.

:func:`matched_groups` counts matching pairs without building them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unicontact.functions.normalize import collation_key
from unicontact.schemas import SENTINEL, SHARED
from unicontact.session import ensure_checkpointing


@dataclass(frozen=True)
class MatchRule:
    """``equal`` columns must all be equal; ``wildcard`` columns equal or either
    the sentinel; at least one of ``any_of`` equal.  ``collated`` compares text
    ignoring case and trailing spaces."""

    equal: tuple = ("email_address",)
    wildcard: tuple = ("name",)
    any_of: tuple = ("company_name", "company_domain")
    sentinel: str = SENTINEL
    collated: bool = False

    def __post_init__(self):
        if not self.equal:
            raise ValueError("a match rule needs at least one equality column to stay an equi-join")

    def key(self, c: Column) -> Column:
        return collation_key(c) if self.collated else c

    def sentinel_key(self) -> Column:
        return self.key(F.lit(self.sentinel))


EXACT_RULE = MatchRule()
COLLATED_RULE = MatchRule(collated=True)


def prefixed(df: DataFrame, prefix: str, columns=SHARED) -> DataFrame:
    return df.select(*[F.col(c).alias(prefix + c) if c in columns else F.col(c) for c in df.columns])


def match_condition(p: DataFrame, o: DataFrame, rule: MatchRule, pp: str = "__p_", op: str = "__o_") -> Column:
    """The rule over two frames whose shared columns carry the prefixes ``pp`` and ``op``."""
    cond = reduce(lambda a, b: a & b, [p[f"__pk_{c}"] == o[f"__ok_{c}"] for c in rule.equal])
    wild = rule.sentinel_key()
    for c in rule.wildcard:
        pv, ov = rule.key(p[pp + c]), rule.key(o[op + c])
        cond = cond & ((pv == ov) | (pv == wild) | (ov == wild))
    if rule.any_of:
        cond = cond & reduce(lambda a, b: a | b, [rule.key(p[pp + c]) == rule.key(o[op + c]) for c in rule.any_of])
    return cond


def _with_equal_keys(df: DataFrame, prefix: str, tag: str, rule: MatchRule, shared) -> DataFrame:
    """The equality keys as text columns.  A missing one becomes a text that follows from
    the row and its side, so that such rows spread and match nothing.  As keys are never
    null, Spark filters neither side before a join, and two joins can share a shuffle."""
    alone = F.concat(F.lit(f"\0{tag}"), F.xxhash64(*[F.col(prefix + c) for c in shared]).cast("string"))
    return df.select("*", *[F.coalesce(rule.key(F.col(prefix + c)).cast("string"), alone).alias(f"__{tag}k_{c}") for c in rule.equal])


def merged_value(p: Column, o: Column, skip_sentinels: bool, sentinel: str = SENTINEL) -> Column:
    """Source priority: the preferred value if not null, else the other.

    With ``skip_sentinels`` the first value that is neither null nor the sentinel
    wins, and only when neither side has one does the plain rule apply.
    """
    if not skip_sentinels:
        return F.coalesce(p, o)
    return F.coalesce(F.when(p != F.lit(sentinel), p), F.when(o != F.lit(sentinel), o), p, o)


def _sides(preferred: DataFrame, other: DataFrame, rule: MatchRule, shared):
    overlap = (set(preferred.columns) & set(other.columns)) - set(shared)
    if overlap:
        raise ValueError(f"columns {sorted(overlap)} appear on both sides of the link")
    p = _with_equal_keys(prefixed(preferred, "__p_", shared), "__p_", "p", rule, shared)
    o = _with_equal_keys(prefixed(other, "__o_", shared), "__o_", "o", rule, shared)
    return p, o


def _without_keys(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("__pk_", "__ok_"))])


def unmatched_rows(preferred: DataFrame, other: DataFrame, rule: MatchRule = EXACT_RULE, shared=SHARED):
    """The rows of each side that match nothing on the other: (preferred, other)."""
    p, o = _sides(preferred, other, rule, shared)
    matches = match_condition(p, o, rule)
    return _without_keys(p.join(o, matches, "left_anti")), _without_keys(o.join(p, matches, "left_anti"))


def _ways(rule: MatchRule) -> Column:
    """Every way in which a row can match, from its compared values and ``__preferred``."""

    def clauses(c: str):
        wild = F.col(c).eqNullSafe(rule.sentinel_key())
        holder = F.when(wild == F.col("__preferred"), "preferred").otherwise("other")
        return [(F.lit("equal"), F.col(c).isNotNull(), F.col(c)), (holder, F.lit(True), F.lit(""))]

    subsets = [s for n in range(1, len(rule.any_of) + 1) for s in combinations(rule.any_of, n)] or [()]
    ways = []
    for chosen in product(*[clauses(c) for c in rule.wildcard]):
        for agree in subsets:
            possible = [ok for _, ok, _ in chosen] + [F.col(c).isNotNull() for c in agree]
            way = F.struct(
                F.array(*[clause for clause, _, _ in chosen]).cast("array<string>").alias("wildcards"),
                F.array(*[F.lit(c) for c in agree]).cast("array<string>").alias("agree"),
                F.array(*[v for _, _, v in chosen], *[F.col(c) for c in agree]).cast("array<string>").alias("values"),
            )
            ways.append(F.when(reduce(lambda a, b: a & b, possible, F.lit(True)), way))
    return F.array_compact(F.array(*ways))


def matched_groups(
    preferred: DataFrame,
    other: DataFrame,
    preferred_counts: dict[str, Column],
    other_counts: dict[str, Column],
    rule: MatchRule = EXACT_RULE,
) -> DataFrame:
    """Matching pairs by group instead of one by one.

    Rows of each side that can match in the same way are summed up, so m rows that match
    n others meet as one row.  Equal rows are summed before they are shuffled, and listed
    under their ways of matching only where all rows with their keys are.  A group holds the ``rule.equal`` columns,
    ``wildcards`` (per wildcard column 'equal', or the side that alone holds the
    sentinel), ``agree`` (the ``any_of`` columns with equal values), ``sign`` and the
    sums of the named counts; the two sets of names must differ.

    A pair is in one group for every set of ``any_of`` columns on which it agrees.
    The sum of sign * preferred count * other count takes each pair once.
    """
    compared = list(dict.fromkeys([*rule.equal, *rule.wildcard, *rule.any_of]))
    counts = [*preferred_counts, *other_counts]
    sums = [F.sum(c).alias(c) for c in counts]

    def rows(df: DataFrame, own: dict[str, Column], is_preferred: bool) -> DataFrame:
        values = [own.get(c, F.lit(0)).cast("long").alias(c) for c in counts]
        known = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in rule.equal])
        return df.where(known).select(*[rule.key(F.col(c)).alias(c) for c in compared], F.lit(is_preferred).alias("__preferred"), *values)

    both = rows(preferred, preferred_counts, True).unionByName(rows(other, other_counts, False))
    together = both.groupBy(*compared, "__preferred").agg(*sums).repartition(*rule.equal)
    listed = together.select(*rule.equal, "__preferred", *counts, F.explode(_ways(rule)).alias("way"))
    groups = listed.groupBy(*rule.equal, "way").agg(*sums, F.min("__preferred").alias("__all"), F.max("__preferred").alias("__any"))
    sign = F.when((F.size("way.agree") == 0) | (F.size("way.agree") % 2 == 1), 1).otherwise(-1)
    return groups.where(F.col("__any") & ~F.col("__all")).select(
        *rule.equal, "way.wildcards", "way.agree", sign.alias("sign"), *counts
    )


def link(
    preferred: DataFrame,
    other: DataFrame,
    rule: MatchRule = EXACT_RULE,
    skip_sentinels: bool = False,
    shared=SHARED,
    larger: str = "other",
) -> DataFrame:
    """Full outer link of two frames by ``rule``.

    One row per matching pair (m mutually matching rows on one side and n on the
    other give m x n rows), plus one per row of either side that matches nothing.
    Shared columns are merged by source priority, ``preferred`` first; every
    other column comes from its own side and is null where that side is absent.
    ``larger`` names the side ('preferred' or 'other') that is costlier to shuffle; the
    rows do not depend on it.
    """
    p, o = _sides(preferred, other, rule, shared)
    matches = match_condition(p, o, rule)
    small, large, key = (o, p, "__ok_") if larger == "preferred" else (p, o, "__pk_")
    alone = large.join(small, matches, "left_outer").where(F.col(key + rule.equal[0]).isNull()).select(*large.columns)
    rows = _without_keys(small.join(large, matches, "left_outer").unionByName(alone, allowMissingColumns=True))
    own = [c for c in rows.columns if not (c.startswith("__p_") or c.startswith("__o_"))]
    merged = [merged_value(F.col("__p_" + c), F.col("__o_" + c), skip_sentinels, rule.sentinel).alias(c) for c in shared]
    return rows.select(*merged, *own)


def link_fold(feeds, rule: MatchRule = EXACT_RULE, skip_sentinels: bool = False, shared=SHARED) -> DataFrame:
    """Link an ordered list of feeds: start from the first, then link each next
    feed with the result so far, the next feed's shared values winning.  Each
    result but the last is stored, so every link is computed once."""
    result, *others = feeds
    for position, feed in enumerate(others):
        if position:
            ensure_checkpointing(result.sparkSession)
            result = result.checkpoint()
        result = link(feed, result, rule, skip_sentinels, shared)
    return result
