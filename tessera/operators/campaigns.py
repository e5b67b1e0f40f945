"""Campaign audiences, exclusions, scheduled actions and campaign reports.

A campaign targets segments of one account.  The audience is the current
positive verdicts of those segments, each profile tagged with the first
exclusion reason that applies (suppressed, recently contacted, recent
purchaser) or none.  Everything is expressed as joins on (account, customer)
keys and per-profile aggregates, so what is shuffled grows with the membership
table and the decision log, not with campaigns times customers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import DAY_MS, DISCOUNT_ARMS, OBJECTIVE_TARGETS, SENDABLE_ARMS
from tessera.operators.sizing import broadcast_if_small
from tessera.session import materialize
from tessera.sources.versioned import latest_segment_verdicts

PROFILE = ["account_id", "customer_id"]


def default_targets() -> Column:
    """Default target segments of the campaign's objective (empty for unknown objectives)."""
    expr = None
    for objective, targets in OBJECTIVE_TARGETS:
        arr = F.array(*[F.lit(t) for t in targets])
        expr = F.when(F.col("objective") == objective, arr) if expr is None else expr.when(F.col("objective") == objective, arr)
    return expr.otherwise(F.array().cast("array<string>"))


def campaign_targets(campaigns: DataFrame) -> DataFrame:
    """(campaign_id, account_id, segment_name) for every target of every campaign."""
    given = F.col("target_segments")
    targets = F.when(given.isNotNull() & (F.size(given) > 0), given).otherwise(default_targets())
    return campaigns.select(
        "campaign_id", "account_id", F.explode(F.array_distinct(targets)).alias("segment_name")
    )


def recent_contacts(
    profiles: DataFrame, decisions: DataFrame, as_of, days: int = 7, ignore_no_send: bool = False
) -> DataFrame:
    """Whether each profile was contacted in ``[as_of - days, as_of]``, when, and with which arm.

    A ``no_send`` decision counts as a contact unless ``ignore_no_send``.
    """
    as_of_ms = to_epoch_ms(as_of)
    window = decisions.filter(
        (F.col("created_at") >= ts_lit(as_of_ms - days * DAY_MS)) & (F.col("created_at") <= ts_lit(as_of_ms))
    )
    if ignore_no_send:
        window = window.filter(F.col("arm_chosen") != "no_send")
    last = window.groupBy(*PROFILE).agg(
        F.max(F.struct("created_at", "decision_id", "arm_chosen")).alias("last")
    )
    return profiles.select(*PROFILE).join(last, PROFILE, "left").select(
        *PROFILE,
        F.col("last").isNotNull().alias("contacted"),
        F.col("last.created_at").alias("last_contact_at"),
        F.col("last.arm_chosen").alias("last_arm"),
    )


def suppression_list(features: DataFrame, account: str | None = None) -> DataFrame:
    """Profiles whose lifecycle state is exactly ``churned``."""
    out = features.filter(F.col("lifecycle_state") == "churned")
    if account is not None:
        out = out.filter(F.col("account_id") == account)
    return out.select(*PROFILE).distinct()


def _campaign_rules(campaigns: DataFrame) -> DataFrame:
    """Target segments and exclusion settings of every campaign with targets."""
    targets = campaign_targets(campaigns).groupBy("campaign_id", "account_id").agg(
        F.array_sort(F.collect_set("segment_name")).alias("targets")
    )
    return targets.join(campaigns.select("campaign_id", "exclusion_days", "exclude_recent_purchasers"), "campaign_id")


def _member_profiles(membership: DataFrame, features: DataFrame, decisions: DataFrame, as_of_ms: int) -> DataFrame:
    """Every profile that is in a segment: its segments and what may exclude it, in one row."""
    segments = (
        latest_segment_verdicts(membership)
        .filter(F.col("in_segment") == 1)
        .groupBy(*PROFILE)
        .agg(F.collect_set("segment_name").alias("segments"))
    )
    suppressed = suppression_list(features).withColumn("suppressed", F.lit(True))
    last_contact = decisions.filter(F.col("created_at") <= ts_lit(as_of_ms)).groupBy(*PROFILE).agg(
        F.max("created_at").alias("last_contact_at")
    )
    return segments.join(suppressed, PROFILE, "left").join(last_contact, PROFILE, "left")


def campaign_audience(
    campaigns: DataFrame,
    membership: DataFrame,
    features: DataFrame,
    decisions: DataFrame,
    as_of,
    decided_only: bool = False,
    details: DataFrame | None = None,
) -> DataFrame:
    """Audience rows per campaign with the first exclusion reason, or null when eligible.

    ``features`` are loaded feature vectors (for suppression).  With ``decided_only``,
    only members for whom their campaign has made a decision.  ``details`` holds at most
    one row per profile, whose further columns its audience rows get.

    An account's campaigns times its customers may be far more rows than any table
    holds.  So all shuffles are of single profiles, and these meet the campaigns last.
    """
    as_of_ms = to_epoch_ms(as_of)
    profiles = _member_profiles(membership, features, decisions, as_of_ms)
    more = []
    if details is not None:
        more = [c for c in details.columns if c not in PROFILE]
        profiles = profiles.join(details, PROFILE, "left")
    cutoff = ts_lit(as_of_ms) - F.make_dt_interval(F.col("exclusion_days"))
    reason = (
        F.when(F.coalesce(F.col("suppressed"), F.lit(False)), F.lit("suppressed"))
        .when(
            F.col("exclusion_days").isNotNull() & F.coalesce(F.col("last_contact_at") >= cutoff, F.lit(False)),
            F.lit("recently_contacted"),
        )
        .when(
            F.coalesce(F.col("exclude_recent_purchasers"), F.lit(False))
            & F.array_contains("segments", "recent_purchasers"),
            F.lit("recent_purchaser"),
        )
        .alias("reason")
    )
    rules = _campaign_rules(campaigns)
    targeted = F.arrays_overlap("segments", "targets")
    if decided_only:
        decided = profiles.join(decisions.select("campaign_id", *PROFILE).distinct(), PROFILE)
        members = decided.join(broadcast_if_small(rules), ["campaign_id", "account_id"]).filter(targeted)
        return members.select("campaign_id", *PROFILE, reason, *more)
    # Campaigns with the same rules have the same audience.
    settings = ["account_id", "targets", "exclusion_days", "exclude_recent_purchasers"]
    alike = rules.groupBy(*settings).agg(F.collect_list("campaign_id").alias("campaign_ids"))
    # Each profile becomes many rows, so even a few megabytes of profiles go to all tasks.
    # In the order of PROFILE the keys would match the joins above, and Spark would leave
    # the exchange out and merge its small partitions.
    tasks = 4 * profiles.sparkSession.sparkContext.defaultParallelism
    members = profiles.repartition(tasks, "customer_id", "account_id").join(broadcast_if_small(alike), "account_id").filter(targeted)
    rows = members.select("campaign_ids", *PROFILE, reason, *more)
    return rows.select(F.explode("campaign_ids").alias("campaign_id"), *PROFILE, "reason", *more)


def campaign_decisions(decisions: DataFrame) -> DataFrame:
    """Newest decision per (campaign, profile); the greatest decision id wins a tie."""
    newest = decisions.filter(F.col("campaign_id").isNotNull()).groupBy("campaign_id", *PROFILE).agg(
        F.max(F.struct("created_at", "decision_id", "arm_chosen")).alias("d")
    )
    return newest.select(
        "campaign_id", *PROFILE, F.col("d.decision_id").alias("decision_id"), F.col("d.arm_chosen").alias("arm")
    )


def vip_profiles(features: DataFrame) -> DataFrame:
    """Profiles of the top value tier, flagged ``vip``."""
    return features.filter(F.col("clv_tier") == "vip").select(*PROFILE).distinct().withColumn("vip", F.lit(True))


def schedule_actions(
    audience: DataFrame, campaigns: DataFrame, decisions: DataFrame | None = None, features: DataFrame | None = None
) -> DataFrame:
    """One action per eligible audience row from its campaign decision.

    ``no_send`` is dropped; discount arms are withheld from VIP profiles of
    campaigns that ask for it.  Without ``decisions`` and ``features``, the audience rows
    themselves carry their decision (``decision_id``, ``arm``) and ``vip``.
    """
    joined = audience.filter(F.col("reason").isNull())
    if decisions is not None:
        joined = joined.select("campaign_id", *PROFILE).join(campaign_decisions(decisions), ["campaign_id", *PROFILE])
    if features is not None:
        joined = joined.join(vip_profiles(features), PROFILE, "left")
    joined = joined.join(broadcast_if_small(campaigns.select("campaign_id", "exclude_vip")), "campaign_id")
    withheld = (
        F.coalesce(F.col("exclude_vip"), F.lit(False))
        & F.coalesce(F.col("vip"), F.lit(False))
        & F.col("arm").isin(*DISCOUNT_ARMS)
    )
    return joined.filter((F.col("arm") != "no_send") & ~withheld).select(
        "campaign_id", *PROFILE, "decision_id", "arm"
    )


def campaign_summary(campaigns: DataFrame, audience: DataFrame, actions: DataFrame, arms=SENDABLE_ARMS) -> DataFrame:
    """Targeted, scheduled and excluded counts per campaign, with count and percent per arm."""
    scheduled = actions.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("scheduled"),
        *[F.count_if(F.col("arm") == a).alias(f"n_{i}") for i, a in enumerate(arms)],
    )
    excluded = audience.filter(F.col("reason").isNotNull()).groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("excluded")
    )
    base = (
        campaigns.select("campaign_id")
        .join(scheduled, "campaign_id", "left")
        .join(excluded, "campaign_id", "left")
        .fillna(0, ["scheduled", "excluded", *[f"n_{i}" for i in range(len(arms))]])
    )
    per_arm = F.array(
        *[F.struct(F.lit(a).alias("arm"), F.col(f"n_{i}").alias("arm_count")) for i, a in enumerate(arms)]
    )
    out = base.select("campaign_id", "scheduled", "excluded", F.inline(per_arm))
    return out.select(
        "campaign_id",
        "arm",
        (F.col("scheduled") + F.col("excluded")).alias("targeted"),
        "scheduled",
        "excluded",
        "arm_count",
        F.when(F.col("scheduled") > 0, F.round(F.lit(100.0) * F.col("arm_count") / F.col("scheduled"), 1))
        .otherwise(F.lit(0.0))
        .alias("arm_percent"),
    )


def latest_rewards(rewards: DataFrame) -> DataFrame:
    """Newest reward per decision id (the greatest reward wins a tie)."""
    return (
        rewards.filter(F.col("decision_id").isNotNull())
        .groupBy("decision_id")
        .agg(F.max(F.struct("created_at", "reward")).alias("r"))
        .select("decision_id", F.col("r.reward").alias("reward"))
    )


def campaign_outcomes(actions: DataFrame, rewards: DataFrame) -> DataFrame:
    """Actions, conversions, conversion rate and mean reward per campaign and arm."""
    joined = actions.join(latest_rewards(rewards), "decision_id", "left")
    return joined.groupBy("campaign_id", "arm").agg(
        F.count(F.lit(1)).alias("actions"),
        F.count_if(F.col("reward") == 1.0).alias("conversions"),
        F.avg("reward").alias("mean_reward"),
    ).select(
        "campaign_id",
        "arm",
        "actions",
        "conversions",
        (F.col("conversions") / F.greatest(F.lit(1), F.col("actions"))).alias("conversion_rate"),
        "mean_reward",
    )


def unnecessary_discounts(decisions: DataFrame, features: DataFrame) -> DataFrame:
    """Discount decisions per account and how many went to high-value profiles.

    ``features`` are loaded vectors; profiles without one count with defaults
    (tier low, order value 0), so they are never unnecessary.
    """
    discounts = decisions.filter(F.col("arm_chosen").isin(*DISCOUNT_ARMS)).select("decision_id", *PROFILE).distinct()
    high = features.filter(
        F.col("clv_tier").isin("high", "vip") | (F.col("avg_order_value") > 250)
    ).select(*PROFILE).distinct().withColumn("high_value", F.lit(True))
    return discounts.join(high, PROFILE, "left").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("discount_decisions"),
        F.count_if(F.coalesce(F.col("high_value"), F.lit(False))).alias("unnecessary_discounts"),
    )


def compare_policies(
    decisions: DataFrame,
    assignments: DataFrame,
    rewards: DataFrame,
    events: DataFrame,
    as_of,
    baseline: str,
    discount_cost: float = 1.0,
) -> DataFrame:
    """Per policy, over observed outcomes: conversions, revenue, discount cost and lift.

    ``assignments`` (decision_id, policy) tells which policy made a decision; only
    decisions with a policy and a logged reward count, each once.  A conversion is
    a newest reward of 1.0; revenue is the purchase amount in the decision's 72-hour
    window; every discount send costs ``discount_cost``.  Lifts compare conversion
    rate and revenue per decision with the ``baseline`` policy, floored at 0.01.
    """
    from tessera.operators.rewards import window_revenue

    made = decisions.select("decision_id", *PROFILE, "arm_chosen", "created_at").distinct()
    labelled = made.join(assignments.select("decision_id", "policy").distinct(), "decision_id")
    labelled = materialize(labelled.join(latest_rewards(rewards), "decision_id"))
    revenue = window_revenue(labelled, events, as_of)
    per_decision = labelled.join(revenue, "decision_id", "left")
    stats = per_decision.groupBy("policy").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("reward") == 1.0).alias("conversions"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        F.count_if(F.col("arm_chosen").isin(*DISCOUNT_ARMS)).alias("discount_sends"),
    )
    stats = stats.select(
        "*",
        (F.col("conversions") / F.greatest(F.lit(1), F.col("decisions"))).alias("conversion_rate"),
        (F.col("revenue") / F.greatest(F.lit(1), F.col("decisions"))).alias("revenue_per_decision"),
        (F.col("discount_sends") * F.lit(discount_cost)).alias("discount_cost"),
    ).withColumn("net_revenue", F.col("revenue") - F.col("discount_cost"))
    base = stats.filter(F.col("policy") == baseline).select(
        F.col("conversion_rate").alias("base_rate"), F.col("revenue_per_decision").alias("base_rpd")
    )
    # ``base`` holds at most one row (policy labels are group keys).
    return stats.join(F.broadcast(base), how="left").select(
        "policy",
        "decisions",
        "conversions",
        "conversion_rate",
        "revenue",
        "revenue_per_decision",
        "discount_sends",
        "discount_cost",
        "net_revenue",
        ((F.col("conversion_rate") - F.col("base_rate")) / F.greatest(F.lit(0.01), F.col("base_rate"))).alias("conversion_lift"),
        ((F.col("revenue_per_decision") - F.col("base_rpd")) / F.greatest(F.lit(0.01), F.col("base_rpd"))).alias("revenue_lift"),
    )
