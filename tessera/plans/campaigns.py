"""Jobs for campaigns and reports over the current tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms
from tessera.functions.constants import POLICY_FEATURES, SAMPLE_AS_OF
from tessera.operators import bandit, campaigns, reports
from tessera.operators.features import all_profiles
from tessera.plans.decisions import current_policy
from tessera.session import materialize
from tessera.sources import store
from tessera.sources.feature_store import load_features, policy_inputs
from tessera.sources.tables import events, read_table
from tessera.sources.versioned import append_version, latest_segment_verdicts

DEFAULT_SEED = 42


def _features(spark: SparkSession, data_dir: str, as_of) -> DataFrame:
    return load_features(read_table(spark, data_dir, "feature_store"), as_of)


def _of_customers(table: DataFrame, customers: list[str] | None) -> DataFrame:
    """Rows of the customers asked for, or all; the filter reaches the scan."""
    return table if customers is None else table.filter(F.col("customer_id").isin(customers))


def _campaigns(spark: SparkSession, data_dir: str, account: str | None) -> DataFrame:
    table = read_table(spark, data_dir, "campaigns")
    return table if account is None else table.filter(F.col("account_id") == account)


def _audience(spark: SparkSession, data_dir: str, as_of, account: str | None = None, decided_only: bool = False) -> DataFrame:
    return campaigns.campaign_audience(
        _campaigns(spark, data_dir, account),
        read_table(spark, data_dir, "segment_membership"),
        _features(spark, data_dir, as_of),
        read_table(spark, data_dir, "decision_log"),
        as_of,
        decided_only,
    )


def _actions(spark: SparkSession, data_dir: str, as_of, account: str | None = None) -> DataFrame:
    return campaigns.schedule_actions(
        _audience(spark, data_dir, as_of, account, decided_only=True),
        read_table(spark, data_dir, "campaigns"),
        read_table(spark, data_dir, "decision_log"),
        _features(spark, data_dir, as_of),
    )


def recent_contacts(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, days: int = 7) -> DataFrame:
    """Contact flag, time and arm of each profile's newest decision in the last ``days``."""
    profiles = all_profiles(read_table(spark, data_dir, "customer_counters"))
    return campaigns.recent_contacts(profiles, read_table(spark, data_dir, "decision_log"), as_of, days)


def suppression_list(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, account: str | None = None) -> DataFrame:
    """Churned profiles that must not be contacted."""
    return campaigns.suppression_list(_features(spark, data_dir, as_of), account)


def campaign_audience(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Audience of every campaign with exclusion reasons."""
    return _audience(spark, data_dir, as_of)


def schedule_actions(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """One action per eligible audience member."""
    return _actions(spark, data_dir, as_of)


def campaign_summary(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, account: str | None = None) -> DataFrame:
    """Targeted, scheduled, excluded and per-arm counts per campaign, or per campaign of one account."""
    return campaigns.campaign_summary(
        _campaigns(spark, data_dir, account),
        _audience(spark, data_dir, as_of, account),
        _actions(spark, data_dir, as_of, account),
    )


def campaign_outcomes(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Conversions and mean reward per campaign and arm."""
    return campaigns.campaign_outcomes(_actions(spark, data_dir, as_of), read_table(spark, data_dir, "reward_log"))


def compare_policies(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, baseline: str = "uniform_discount") -> DataFrame:
    """Each policy against the one that always gives a discount: conversions, revenue, discount cost, lift."""
    return campaigns.compare_policies(
        read_table(spark, data_dir, "decision_log"),
        read_table(spark, data_dir, "policy_assignments"),
        read_table(spark, data_dir, "reward_log"),
        events(spark, data_dir),
        as_of,
        baseline,
    )


def unnecessary_discounts(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """Discount decisions per account and those sent to high-value profiles."""
    return campaigns.unnecessary_discounts(read_table(spark, data_dir, "decision_log"), _features(spark, data_dir, as_of))


def run_campaign_decisions(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, seed: int = DEFAULT_SEED) -> DataFrame:
    """Audience, bandit decision, decision log and scheduled sends for every campaign.

    Eligible audience members get a fresh decision from the current policy on
    their feature vector; every decision is appended to the decision log (as
    the version of ``as_of``) with its feature snapshot, and the returned rows
    are the scheduled sends: no ``no_send``, and no discounts to VIPs when the
    campaign asks for it.
    """
    as_of_ms = to_epoch_ms(as_of)
    camp = read_table(spark, data_dir, "campaigns")
    membership = read_table(spark, data_dir, "segment_membership")
    features = _features(spark, data_dir, as_of)
    choices = materialize(
        _profile_choices(spark, data_dir, membership, as_of, seed).join(campaigns.vip_profiles(features), campaigns.PROFILE, "left")
    )
    audience = campaigns.campaign_audience(
        camp, membership, features, read_table(spark, data_dir, "decision_log"), as_of, details=choices
    ).withColumn("decision_id", F.abs(F.xxhash64(F.lit(as_of_ms), "campaign_id", "account_id", "customer_id")))
    decisions = audience.filter(F.col("reason").isNull()).select(
        "decision_id",
        "campaign_id",
        "account_id",
        "customer_id",
        F.col("arm").alias("arm_chosen"),
        "feature_snapshot",
        F.timestamp_millis(F.lit(as_of_ms)).alias("created_at"),
    )
    append_version(decisions, store.table_path(spark, data_dir, "decision_log"), "created_at", "run_campaign_decisions")
    return campaigns.schedule_actions(audience, camp)


def _profile_choices(spark: SparkSession, data_dir: str, membership: DataFrame, as_of, seed: int) -> DataFrame:
    """The arm that the current policy chooses for each profile in a segment, with its feature snapshot.

    The choice depends on the profile alone, so it is made once for all campaigns.
    """
    arms = bandit.read_policy(current_policy(spark, data_dir, as_of))
    members = latest_segment_verdicts(membership).filter(F.col("in_segment") == 1).select(*campaigns.PROFILE).distinct()
    inputs = policy_inputs(read_table(spark, data_dir, "feature_store"), as_of, POLICY_FEATURES)
    # Profiles without an unexpired vector are scored on zero features.
    scored_inputs = members.join(inputs, campaigns.PROFILE, "left").withColumn(
        "x", F.coalesce(F.col("x"), F.array(*[F.lit(0.0) for _ in POLICY_FEATURES]))
    )
    snapshot = F.to_json(F.struct(*[F.col("x")[i].alias(name) for i, name in enumerate(POLICY_FEATURES)]))
    choices = bandit.decide(scored_inputs.withColumn("feature_snapshot", snapshot), arms, seed, keep=("feature_snapshot",))
    # A profile whose vector is stored more than once still gets one decision.
    one = choices.groupBy(*campaigns.PROFILE).agg(F.max(F.struct("arm", "feature_snapshot")).alias("c"))
    return one.select(*campaigns.PROFILE, "c.arm", "c.feature_snapshot")


# ---- reports ----------------------------------------------------------------------------


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members per segment, largest first."""
    return reports.segment_counts(read_table(spark, data_dir, "segment_membership"))


def segment_members(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """The newest members per account and segment."""
    return reports.segment_members(read_table(spark, data_dir, "segment_membership"), limit)


def customer_segments(spark: SparkSession, data_dir: str, only_members: bool = True) -> DataFrame:
    """Current positive verdicts per profile."""
    return reports.customer_segments(read_table(spark, data_dir, "segment_membership"), only_members)


def segment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members, evaluated profiles, percent and rule text per segment."""
    return reports.segment_detail(read_table(spark, data_dir, "segment_membership"))


def segment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into and exits from segments, to trigger follow-ups such as win-back messages."""
    return reports.segment_changes(read_table(spark, data_dir, "segment_membership"))


def customer_scores(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, customers: list[str] | None = None) -> DataFrame:
    """The three scores of every unexpired feature vector, or of those of some customers."""
    return reports.customer_scores(_of_customers(_features(spark, data_dir, as_of), customers))


def list_customers(
    spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, search: str = "CUST_0", page: int = 2, page_size: int = 50
) -> DataFrame:
    """One page of a case-insensitive customer search with the total."""
    return reports.list_customers(_features(spark, data_dir, as_of), search, page, page_size)


def customer_activity(
    spark: SparkSession, data_dir: str, page: int = 1, page_size: int = 20, customers: list[str] | None = None
) -> DataFrame:
    """First page of the current counters of each profile, or of those of some customers."""
    return reports.customer_activity(_of_customers(read_table(spark, data_dir, "customer_counters"), customers), page, page_size)


def decision_history(spark: SparkSession, data_dir: str, limit: int = 20, customers: list[str] | None = None) -> DataFrame:
    """Newest decisions with rewards of each profile, or of those of some customers."""
    return reports.decision_history(_of_customers(read_table(spark, data_dir, "decision_log"), customers), read_table(spark, data_dir, "reward_log"), limit)


def customer_profiles(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF, customers: list[str] | None = None) -> DataFrame:
    """Scores, segments, activity and last decision of every customer, or of those asked for."""
    return reports.customer_profiles(
        read_table(spark, data_dir, "feature_store"),
        read_table(spark, data_dir, "segment_membership"),
        read_table(spark, data_dir, "customer_counters"),
        read_table(spark, data_dir, "decision_log"),
        read_table(spark, data_dir, "reward_log"),
        as_of,
        customers,
    )


def recent_decisions(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Newest decisions overall."""
    return reports.recent_decisions(read_table(spark, data_dir, "decision_log"), limit)


def account_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current account metrics."""
    return reports.account_report(read_table(spark, data_dir, "account_metrics"))


def dashboard_stats(spark: SparkSession, data_dir: str, as_of=SAMPLE_AS_OF) -> DataFrame:
    """One-row dashboard."""
    return reports.dashboard_stats(
        _features(spark, data_dir, as_of),
        read_table(spark, data_dir, "segment_membership"),
        read_table(spark, data_dir, "customer_counters"),
    )
