"""Rule-based segments over the current counters.

A rule is a name and a boolean Column over the wide counter row of a profile.
All rules are evaluated in one projection of one scan (no per-rule query), and
a missing metric fails any comparison.  Incremental refresh semi-joins the
changed profiles before the pivot, so only their counters are aggregated.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import SEGMENTS
from tessera.operators.features import PROFILE, WIDE_METRICS, changed_profiles, counters_wide
from tessera.sources.versioned import latest_segment_verdicts


def _ge(metric: str, value: float) -> Column:
    return F.coalesce(F.col(metric) >= value, F.lit(False))


def default_rules() -> dict[str, Column]:
    """The seven segment rules, keyed by segment name, in evaluation order."""
    return {
        "high_engagers": _ge("email_opened_7d", 3) | _ge("link_clicked_7d", 2),
        "recent_purchasers": _ge("purchase_made_7d", 1),
        "at_risk": F.coalesce(F.col("days_since_last_purchase") > 30, F.lit(False)) & ~_ge("purchase_made_30d", 1),
        "active_browsers": _ge("page_viewed_7d", 5),
        "cart_abandoners": _ge("cart_abandoned_3d", 1),
        "vip_lapsed": F.coalesce((F.col("clv_tier") == 4) & (F.col("days_since_last_purchase") > 60), F.lit(False)),
        "discount_sensitive": _ge("discount_sensitivity", 0.6),
    }


# Human-readable condition of each rule, for reports.
RULE_TEXT = {
    "high_engagers": "email_opened_7d >= 3 OR link_clicked_7d >= 2",
    "recent_purchasers": "purchase_made_7d >= 1",
    "at_risk": "days_since_last_purchase > 30 AND NOT purchase_made_30d >= 1",
    "active_browsers": "page_viewed_7d >= 5",
    "cart_abandoners": "cart_abandoned_3d >= 1",
    "vip_lapsed": "clv_tier = 4 AND days_since_last_purchase > 60",
    "discount_sensitive": "discount_sensitivity >= 0.6",
}


def segment_members(wide: DataFrame, rule: Column) -> DataFrame:
    """Profiles of the wide table that satisfy ``rule``."""
    return wide.filter(rule).select(*PROFILE)


def segment_from_counters(counters: DataFrame, name: str) -> DataFrame:
    """Members of one named default segment, from the counter table.

    Only the rule's own metrics are read: a profile without any of them fails it.
    """
    metrics = sorted(set(re.findall(r"[a-z][a-z0-9_]*_[a-z0-9_]+", RULE_TEXT[name])))
    counters = counters.filter(F.col("metric_name").isin(metrics))
    return segment_members(counters_wide(counters), default_rules()[name])


def evaluate_segments(
    wide: DataFrame, as_of, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """One 0/1 verdict row per profile and rule (profiles x rules rows)."""
    rules = dict(rules or default_rules())
    verdicts = F.array(
        *[
            F.struct(F.lit(name).alias("segment_name"), rule.cast("int").alias("in_segment"))
            for name, rule in rules.items()
        ]
    )
    return wide.select(*PROFILE, F.inline(verdicts)).withColumn("evaluated_at", ts_lit(to_epoch_ms(as_of)))


def evaluate_from_counters(counters: DataFrame, as_of, rules: Mapping[str, Column] | None = None) -> DataFrame:
    """Verdicts for every profile of the counter table."""
    return evaluate_segments(counters_wide(counters, WIDE_METRICS), as_of, rules)


def refreshed_verdicts(
    counters: DataFrame, as_of, lookback_ms: int | None = 10 * 60 * 1000, rules: Mapping[str, Column] | None = None
) -> DataFrame:
    """New verdicts for the profiles that changed within the lookback."""
    changed = changed_profiles(counters, as_of, lookback_ms)
    scoped = counters.join(changed, PROFILE, "left_semi")
    return evaluate_from_counters(scoped, as_of, rules)


def merge_verdicts(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Current membership: fresh verdicts replace stored ones for the same key."""
    keys = [*PROFILE, "segment_name"]
    current = latest_segment_verdicts(stored)
    kept = current.join(fresh.select(*keys), keys, "left_anti")
    cols = [*keys, "in_segment", "evaluated_at"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def incremental_segments(
    counters: DataFrame,
    membership: DataFrame,
    as_of,
    lookback_ms: int | None = 10 * 60 * 1000,
    rules: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Membership after re-evaluating only changed profiles; the rest keep their verdicts."""
    return merge_verdicts(membership, refreshed_verdicts(counters, as_of, lookback_ms, rules))


def segment_sizes(verdicts: DataFrame, names=SEGMENTS) -> DataFrame:
    """Members per named segment (0 allowed) from a verdict table."""
    counts = verdicts.groupBy("segment_name").agg(F.sum("in_segment").cast("bigint").alias("members"))
    names_df = verdicts.sparkSession.createDataFrame([(n,) for n in names], "segment_name string")
    return names_df.join(counts, "segment_name", "left").select(
        "segment_name", F.coalesce(F.col("members"), F.lit(0).cast("bigint")).alias("members")
    )
