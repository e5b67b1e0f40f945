"""Feature vectors and scores from the current counter table.

The counter table is long (one row per profile and metric, many versions).  The
wide view is built in one hash aggregate per profile: for each needed metric the
newest (computed_at, value) struct is kept with a conditional ``max``, which both
picks the current version and pivots, with no separate latest-version pass and
no join.  Features, tiers, lifecycle states and churn risk are then plain
column expressions over that one row per profile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import CLV_TIER_CODES, NEVER_PURCHASED

PROFILE = ["account_id", "customer_id"]

# Metrics the segment rules and the feature vector read, in output order.
WIDE_METRICS = (
    "email_opened_7d",
    "email_opened_30d",
    "link_clicked_7d",
    "link_clicked_30d",
    "page_viewed_7d",
    "purchase_made_7d",
    "purchase_made_30d",
    "purchase_amount_30d",
    "cart_abandoned_3d",
    "cart_abandoned_30d",
    "clv_tier",
    "days_since_last_purchase",
    "discount_sensitivity",
)

# Extra metrics the feature vector reads when a job has written them.
FEATURE_EXTRA_METRICS = ("preferred_send_hour", "purchases_with_campaign_id", "total_purchases")


def all_profiles(counters: DataFrame) -> DataFrame:
    """Distinct (account, customer) profiles of the counter table."""
    return counters.select(*PROFILE).distinct()


def changed_profiles(counters: DataFrame, as_of, lookback_ms: int | None = 10 * 60 * 1000) -> DataFrame:
    """Profiles with any counter version strictly newer than ``as_of - lookback``.

    With ``lookback_ms=None`` every profile counts as changed.
    """
    if lookback_ms is None:
        return all_profiles(counters)
    cutoff = to_epoch_ms(as_of) - lookback_ms
    return counters.filter(F.col("computed_at") > ts_lit(cutoff)).select(*PROFILE).distinct()


def counters_wide(counters: DataFrame, metrics: Sequence[str] = WIDE_METRICS) -> DataFrame:
    """One row per profile, one column per metric holding its current value (or null).

    The current value is the one with the greatest ``computed_at``, the greatest
    value winning a tie.
    """
    wanted = counters.filter(F.col("metric_name").isin(*metrics))
    wide = current_values(wanted.groupBy(*PROFILE).agg(*newest_values(metrics)), metrics)
    return all_profiles(counters).join(wide, PROFILE, "left")


def newest_values(metrics: Sequence[str]) -> list[Column]:
    """For each metric the aggregate of counter rows that keeps the newest (computed_at, value)."""
    version = F.struct(F.col("computed_at"), F.col("metric_value"))
    return [F.max(F.when(F.col("metric_name") == m, version)).alias(m) for m in metrics]


def current_values(newest: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Profiles with the plain values of the metrics that :func:`newest_values` has kept."""
    return newest.select(*PROFILE, *[F.col(f"`{m}`.metric_value").alias(m) for m in metrics])


def _m(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0.0))


def open_rate(window: str) -> Column:
    """Opens over max(1, opens + clicks) in ``window``, 4 decimals."""
    opens = _m(f"email_opened_{window}")
    clicks = _m(f"link_clicked_{window}")
    return F.round(opens / F.greatest(F.lit(1.0), opens + clicks), 4)


def derive_features(wide: DataFrame) -> DataFrame:
    """Open rates, purchase count, order value, cart count and send hour per profile."""
    purchases = _m("purchase_made_30d")
    aov = F.when(purchases != 0, F.round(_m("purchase_amount_30d") / purchases, 2)).otherwise(F.lit(0.0))
    # greatest/least skip nulls, so clamp only present values and default the rest.
    hour = F.col("preferred_send_hour") if "preferred_send_hour" in wide.columns else F.lit(None).cast("double")
    send_hour = F.when(hour.isNotNull(), F.least(F.greatest(hour, F.lit(0.0)), F.lit(23.0))).otherwise(F.lit(12.0))
    return wide.select(
        *PROFILE,
        *[c for c in wide.columns if c not in PROFILE and c != "preferred_send_hour"],
        open_rate("7d").alias("email_open_rate_7d"),
        open_rate("30d").alias("email_open_rate_30d"),
        purchases.cast("int").alias("purchase_count_30d"),
        aov.alias("avg_order_value"),
        _m("cart_abandoned_30d").alias("cart_abandon_rate_30d"),
        send_hour.cast("int").alias("preferred_send_hour"),
    )


def recency(wide: DataFrame) -> Column:
    """Current days since the last purchase, 999 when absent."""
    return F.coalesce(F.col("days_since_last_purchase"), F.lit(float(NEVER_PURCHASED))).cast("int")


def lifecycle_state_col(days: Column, purchases_30d: Column, recently_active: Column) -> Column:
    """First match: never bought, active, at risk, lapsed, churned."""
    return (
        F.when(days == NEVER_PURCHASED, F.when(recently_active, F.lit("new")).otherwise(F.lit("churned")))
        .when((days <= 30) | (purchases_30d > 0), F.lit("active"))
        .when(days <= 90, F.when(recently_active, F.lit("at_risk")).otherwise(F.lit("lapsed")))
        .when(days <= 180, F.lit("lapsed"))
        .otherwise(F.lit("churned"))
    )


def clv_tier_col(purchase_count: Column, avg_order_value: Column) -> Column:
    """Value tier from purchase count times rounded order value."""
    spend = purchase_count * avg_order_value
    return (
        F.when(spend > 2000, F.lit("vip"))
        .when(spend > 500, F.lit("high"))
        .when(spend >= 50, F.lit("medium"))
        .otherwise(F.lit("low"))
    )


def churn_risk_col(days: Column, open_rate_7d: Column, purchase_count: Column, tier: Column) -> Column:
    """Rule-based churn risk in tenths, capped at 1.0."""
    tenths = (
        F.when(days > 90, 4).otherwise(0)
        + F.when(days > 180, 3).otherwise(0)
        + F.when(open_rate_7d < 0.1, 2).otherwise(0)
        + F.when((purchase_count == 0) & tier.isin("high", "vip"), 1).otherwise(0)
    )
    return F.round(F.least(tenths, F.lit(10)) / F.lit(10.0), 2)


def discount_sensitivity_col(with_campaign: Column, total: Column) -> Column:
    """Campaign purchases over all purchases, capped at 1, 4 decimals; 0 without purchases."""
    return F.when(total > 0, F.round(F.least(F.lit(1.0), with_campaign / total), 4)).otherwise(F.lit(0.0))


def clv_tier_code(tier: Column) -> Column:
    """Numeric code of a value tier (low 1 ... vip 4)."""
    expr = None
    for name, code in CLV_TIER_CODES:
        expr = (F.when(tier == name, F.lit(float(code))) if expr is None else expr.when(tier == name, F.lit(float(code))))
    return expr


def features_from_wide(wide: DataFrame, as_of, basis: str = "30d") -> DataFrame:
    """The twelve-field feature vector from a wide counter row per profile."""
    if basis not in ("30d", "lifetime"):
        raise ValueError("basis must be '30d' or 'lifetime'")
    derived = derive_features(wide)
    days = recency(derived)
    active = (_m("email_opened_7d") > 0) | (_m("page_viewed_7d") > 0)
    state = lifecycle_state_col(days, _m("purchase_made_30d"), active)
    count_for_tier = F.col("purchase_count_30d") if basis == "30d" else _m("total_purchases") if "total_purchases" in derived.columns else F.lit(0.0)
    tier = clv_tier_col(count_for_tier, F.col("avg_order_value"))
    has_totals = "total_purchases" in derived.columns and "purchases_with_campaign_id" in derived.columns
    sensitivity = (
        discount_sensitivity_col(_m("purchases_with_campaign_id"), _m("total_purchases"))
        if has_totals
        else F.lit(0.0)
    )
    staged = derived.select(
        *PROFILE,
        "email_open_rate_7d",
        "email_open_rate_30d",
        "purchase_count_30d",
        days.alias("days_since_last_purchase"),
        "avg_order_value",
        "cart_abandon_rate_30d",
        "preferred_send_hour",
        state.alias("lifecycle_state"),
        tier.alias("clv_tier"),
        sensitivity.alias("discount_sensitivity"),
    )
    return staged.select(
        *PROFILE,
        "email_open_rate_7d",
        "email_open_rate_30d",
        "purchase_count_30d",
        "days_since_last_purchase",
        "avg_order_value",
        "cart_abandon_rate_30d",
        "preferred_send_hour",
        "lifecycle_state",
        "clv_tier",
        churn_risk_col(
            F.col("days_since_last_purchase"),
            F.col("email_open_rate_7d"),
            F.col("purchase_count_30d"),
            F.col("clv_tier"),
        ).alias("churn_risk_score"),
        "discount_sensitivity",
        ts_lit(to_epoch_ms(as_of)).alias("updated_at"),
    )


def customer_features(
    counters: DataFrame, as_of, profiles: DataFrame | None = None, basis: str = "30d"
) -> DataFrame:
    """Feature vectors for all profiles, or only those in ``profiles`` (a semi join)."""
    if profiles is not None:
        counters = counters.join(profiles.select(*PROFILE), PROFILE, "left_semi")
    wide = counters_wide(counters, WIDE_METRICS + FEATURE_EXTRA_METRICS)
    return features_from_wide(wide, as_of, basis)


def lifecycle_state(counters: DataFrame) -> DataFrame:
    """Lifecycle state per profile from current recency and recent activity."""
    wide = counters_wide(counters, ("email_opened_7d", "page_viewed_7d", "purchase_made_30d", "days_since_last_purchase"))
    active = (_m("email_opened_7d") > 0) | (_m("page_viewed_7d") > 0)
    return wide.select(
        *PROFILE, lifecycle_state_col(recency(wide), _m("purchase_made_30d"), active).alias("lifecycle_state")
    )


def clv_tier(counters: DataFrame, basis: str = "30d") -> DataFrame:
    """Value tier per profile; ``basis='lifetime'`` uses total purchases."""
    return customer_features(counters, 0, basis=basis).select(*PROFILE, "clv_tier")


def churn_risk(counters: DataFrame) -> DataFrame:
    """Churn risk score per profile."""
    return customer_features(counters, 0).select(*PROFILE, "churn_risk_score")


def score_writeback(features: DataFrame, as_of) -> DataFrame:
    """Four counter rows per profile: tier code, recency, sensitivity, churn risk."""
    entries = F.array(
        F.struct(F.lit("clv_tier").alias("metric_name"), clv_tier_code(F.col("clv_tier")).alias("metric_value")),
        F.struct(
            F.lit("days_since_last_purchase").alias("metric_name"),
            F.col("days_since_last_purchase").cast("double").alias("metric_value"),
        ),
        F.struct(
            F.lit("discount_sensitivity").alias("metric_name"),
            F.col("discount_sensitivity").cast("double").alias("metric_value"),
        ),
        F.struct(
            F.lit("churn_risk_score").alias("metric_name"),
            F.col("churn_risk_score").cast("double").alias("metric_value"),
        ),
    )
    return features.select(*PROFILE, F.inline(entries)).withColumn("computed_at", ts_lit(to_epoch_ms(as_of)))


def lifecycle_distribution(features: DataFrame) -> DataFrame:
    """Profiles per lifecycle state."""
    return features.groupBy("lifecycle_state").agg(F.count(F.lit(1)).alias("customers"))
