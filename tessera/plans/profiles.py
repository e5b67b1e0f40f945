"""Jobs over the event log and the counter table: counters, metrics, features, segments.

Each function takes ``(spark, data_dir)``, reads the tables of ``data_dir`` and
returns the result DataFrame.  ``as_of`` defaults to the evaluation time of the
bundled sample tables; pass another instant for other data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.constants import SAMPLE_AS_OF
from tessera.operators import accounts, counters, features, segments
from tessera.sources import versioned
from tessera.sources.tables import events, read_table

LOOKBACK_MS = 10 * 60 * 1000


def _counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_counters")


# ---- event aggregation ---------------------------------------------------------------


def fan_out_increments(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """(metric, increment) rows of every event for every window it falls in."""
    return counters.fan_out_increments(events(spark, data_dir), as_of)


def customer_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Trailing-window counters per profile and metric at ``as_of``."""
    return counters.customer_counters(events(spark, data_dir), as_of)


def event_type_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Events per profile, type and window."""
    return counters.event_type_counters(events(spark, data_dir), as_of)


def campaign_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Campaign-tagged events per profile, type, campaign and window."""
    return counters.campaign_counters(events(spark, data_dir), as_of)


def category_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Events per profile, type, product category and window."""
    return counters.category_counters(events(spark, data_dir), as_of)


def purchase_amounts(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Purchase amount sums per profile and window."""
    return counters.purchase_amounts(events(spark, data_dir), as_of)


def total_event_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Events of any valid type per profile and window."""
    return counters.total_event_counters(events(spark, data_dir), as_of)


def purchase_history(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Purchase recency and totals per profile."""
    return counters.purchase_history(events(spark, data_dir), as_of)


def preferred_send_hour(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Most frequent UTC open hour per profile."""
    return counters.preferred_send_hour(events(spark, data_dir), as_of)


def discount_sensitivity(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Share of campaign-tagged purchases per profile, from the event log."""
    return counters.discount_sensitivity(events(spark, data_dir), as_of)


def account_totals(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Four all-time totals per account."""
    return accounts.account_totals(events(spark, data_dir), as_of)


def account_period_metrics(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Four account metrics over their named periods."""
    return accounts.account_period_metrics(events(spark, data_dir), as_of)


def approx_active_customers(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Approximate 7-day active customers per account."""
    return accounts.approx_active_customers(events(spark, data_dir), as_of)


# ---- versioned tables ----------------------------------------------------------------


def latest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version of each counter."""
    return versioned.latest_counters(_counters(spark, data_dir))


def latest_segment_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest verdict of each (profile, segment)."""
    return versioned.latest_segment_verdicts(read_table(spark, data_dir, "segment_membership"))


def latest_account_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest value of each account metric."""
    return versioned.latest_account_metrics(read_table(spark, data_dir, "account_metrics"))


# ---- features --------------------------------------------------------------------------


def changed_profiles(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, lookback_ms=LOOKBACK_MS) -> DataFrame:
    """Profiles with a counter version newer than ``as_of - lookback``."""
    return features.changed_profiles(_counters(spark, data_dir), as_of, lookback_ms)


def all_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every profile of the counter table."""
    return features.all_profiles(_counters(spark, data_dir))


def counters_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current counters pivoted to one row per profile."""
    return features.counters_wide(_counters(spark, data_dir))


def customer_features(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """The twelve-field feature vector per profile."""
    return features.customer_features(_counters(spark, data_dir), as_of)


def derive_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open rates, order value, cart count and send hour per profile."""
    wide = features.counters_wide(_counters(spark, data_dir), features.WIDE_METRICS + features.FEATURE_EXTRA_METRICS)
    return features.derive_features(wide).select(
        "account_id",
        "customer_id",
        "email_open_rate_7d",
        "email_open_rate_30d",
        "purchase_count_30d",
        "avg_order_value",
        "cart_abandon_rate_30d",
        "preferred_send_hour",
    )


def lifecycle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifecycle state per profile."""
    return features.lifecycle_state(_counters(spark, data_dir))


def clv_tier(spark: SparkSession, data_dir: str, basis: str = "30d") -> DataFrame:
    """Value tier per profile."""
    return features.clv_tier(_counters(spark, data_dir), basis)


def churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn risk per profile."""
    return features.churn_risk(_counters(spark, data_dir))


def score_writeback(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Scores of every profile as counter rows."""
    return features.score_writeback(features.customer_features(_counters(spark, data_dir), as_of), as_of)


def lifecycle_distribution(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Profiles per lifecycle state."""
    return features.lifecycle_distribution(features.customer_features(_counters(spark, data_dir), as_of))


# ---- segments --------------------------------------------------------------------------


def _segment(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return segments.segment_from_counters(_counters(spark, data_dir), name)

    job.__name__ = f"segment_{name}"
    job.__doc__ = f"Profiles in the {name} segment: {segments.RULE_TEXT[name]}."
    return job


segment_high_engagers = _segment("high_engagers")
segment_recent_purchasers = _segment("recent_purchasers")
segment_at_risk = _segment("at_risk")
segment_active_browsers = _segment("active_browsers")
segment_cart_abandoners = _segment("cart_abandoners")
segment_vip_lapsed = _segment("vip_lapsed")
segment_discount_sensitive = _segment("discount_sensitive")


def evaluate_segments(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """0/1 verdicts of every profile for the seven rules."""
    return segments.evaluate_from_counters(_counters(spark, data_dir), as_of)


def incremental_segments(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, lookback_ms=LOOKBACK_MS) -> DataFrame:
    """Membership after re-evaluating only the changed profiles."""
    return segments.incremental_segments(
        _counters(spark, data_dir), read_table(spark, data_dir, "segment_membership"), as_of, lookback_ms
    )


def segment_sizes_from_counters(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Members of each of the seven segments, evaluated fresh from the counters."""
    return segments.segment_sizes(segments.evaluate_from_counters(_counters(spark, data_dir), as_of))


def segment_counts_from_events(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """How many customers are in each segment now, computed end to end from the event log.

    One aggregate per profile yields the windowed counts the rules read and the
    purchase history (recency, discount sensitivity); the seven rules are then
    one projection and the sizes one small aggregate, largest first.  The value
    tier is that of a customer's whole spend, as lapsed ones have none of late.
    """
    needed = [m for m in features.WIDE_METRICS if m not in ("clv_tier", "days_since_last_purchase", "discount_sensitivity")]
    wide = counters.segment_inputs(events(spark, data_dir), as_of, needed).withColumn(
        "discount_sensitivity",
        features.discount_sensitivity_col(F.col("purchases_with_campaign_id"), F.col("total_purchases")),
    ).withColumn("clv_tier", features.clv_tier_code(features.clv_tier_col(F.lit(1), F.col("total_spend"))))
    verdicts = segments.evaluate_segments(wide, as_of)
    return segments.segment_sizes(verdicts).orderBy(F.col("members").desc(), "segment_name")
