"""Reports over the current tables: segment sizes and members, customer lookups,
activity pages, decision history and the dashboard.

Top-k per group uses ``row_number`` filtered by rank, which Spark plans as a
``WindowGroupLimit``: each map task keeps only its best rows per group before
the shuffle, so a large group never sends all its rows to one task.  Global
pages use ``orderBy().limit()`` (``TakeOrderedAndProject``), so only the first
``page * page_size`` rows are ever ordered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.campaigns import latest_rewards
from tessera.operators.rewards import distinct_decisions
from tessera.operators.segments import RULE_TEXT
from tessera.sources.feature_store import load_features
from tessera.sources.versioned import latest_account_metrics, latest_counters, latest_segment_verdicts

PROFILE = ["account_id", "customer_id"]


def one_row_join(*frames: DataFrame) -> DataFrame:
    """Side-by-side combination of single-row aggregates (each side holds one row)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def segment_counts(membership: DataFrame) -> DataFrame:
    """Members per segment from current verdicts, largest first; empty segments absent."""
    current = latest_segment_verdicts(membership).filter(F.col("in_segment") == 1)
    return (
        current.groupBy("segment_name")
        .agg(F.count(F.lit(1)).alias("members"))
        .orderBy(F.col("members").desc(), F.col("segment_name"))
    )


def segment_members(membership: DataFrame, limit: int = 100, segment: str | None = None, account: str | None = None) -> DataFrame:
    """The ``limit`` most recently evaluated members per (account, segment)."""
    current = latest_segment_verdicts(membership).filter(F.col("in_segment") == 1)
    if segment is not None:
        current = current.filter(F.col("segment_name") == segment)
    if account is not None:
        current = current.filter(F.col("account_id") == account)
    w = Window.partitionBy("account_id", "segment_name").orderBy(F.col("evaluated_at").desc(), F.col("customer_id"))
    return (
        current.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= limit)
        .select("account_id", "segment_name", "customer_id", "evaluated_at", "rank")
    )


def customer_segments(membership: DataFrame, only_members: bool = True, customer: str | None = None) -> DataFrame:
    """Each profile's current verdicts (positive only by default)."""
    current = latest_segment_verdicts(membership)
    if customer is not None:
        current = current.filter(F.col("customer_id") == customer)
    if only_members:
        current = current.filter(F.col("in_segment") == 1)
    return current


def segment_detail(membership: DataFrame, rules: dict[str, str] = RULE_TEXT) -> DataFrame:
    """Members, evaluated profiles, member percent and rule text per segment."""
    current = latest_segment_verdicts(membership)
    agg = current.groupBy("segment_name").agg(
        F.count_if(F.col("in_segment") == 1).alias("members"),
        F.count(F.lit(1)).alias("evaluated"),
    )
    text = F.create_map(*[x for k, v in rules.items() for x in (F.lit(k), F.lit(v))])
    return agg.select(
        "segment_name",
        "members",
        "evaluated",
        F.round(F.lit(100.0) * F.col("members") / F.col("evaluated"), 1).alias("percent"),
        F.try_element_at(text, F.col("segment_name")).alias("rule"),
    )


def segment_changes(membership: DataFrame) -> DataFrame:
    """Every time a profile entered or left a segment, with the time of the verdict before.

    Verdicts of one instant are one version, in which membership wins.
    """
    key = [*PROFILE, "segment_name"]
    versions = membership.groupBy(*key, "evaluated_at").agg(F.max("in_segment").alias("in_segment"))
    by_time = Window.partitionBy(*key).orderBy("evaluated_at")
    is_member = F.col("in_segment") == 1
    return (
        versions.select(
            *key,
            F.col("evaluated_at").alias("changed_at"),
            F.when(is_member, "entered").otherwise("left").alias("change"),
            F.lag("evaluated_at").over(by_time).alias("previous_at"),
            (is_member != F.lag(is_member, 1, False).over(by_time)).alias("changed"),
        )
        .filter("changed")
        .drop("changed")
    )


def customer_scores(features: DataFrame) -> DataFrame:
    """The three scores of every loaded feature vector."""
    return features.select(*PROFILE, "clv_tier", "churn_risk_score", "discount_sensitivity")


def list_customers(features: DataFrame, search: str, page: int = 1, page_size: int = 50) -> DataFrame:
    """One page of profiles whose id contains ``search`` (case-insensitive), with the total."""
    matches = features.filter(F.lower(F.col("customer_id")).contains(search.lower()))
    total = matches.agg(F.count(F.lit(1)).alias("total"))
    upto = page * page_size
    head = matches.orderBy("customer_id", "account_id").limit(upto)
    w = Window.orderBy("customer_id", "account_id")
    ranked = head.withColumn("position", F.row_number().over(w).cast("bigint")).filter(
        F.col("position") > (page - 1) * page_size
    )
    return one_row_join(ranked, total).select(*PROFILE, "lifecycle_state", "clv_tier", "position", "total")


def customer_activity(counters: DataFrame, page: int = 1, page_size: int = 20) -> DataFrame:
    """Each profile's current counters, newest first, one page, with the profile's total."""
    current = latest_counters(counters)
    w = Window.partitionBy(*PROFILE).orderBy(F.col("computed_at").desc(), F.col("metric_name"))
    totals = Window.partitionBy(*PROFILE)
    ranked = current.withColumn("rank", F.row_number().over(w)).withColumn("total", F.count(F.lit(1)).over(totals))
    lo, hi = (page - 1) * page_size, page * page_size
    return ranked.filter((F.col("rank") > lo) & (F.col("rank") <= hi)).select(
        *PROFILE, "metric_name", "metric_value", "computed_at", "rank", "total"
    )


def decision_history(decisions: DataFrame, rewards: DataFrame, limit: int = 20) -> DataFrame:
    """Each profile's ``limit`` newest decisions with their latest reward."""
    distinct = distinct_decisions(decisions)
    w = Window.partitionBy(*PROFILE).orderBy(F.col("created_at").desc(), F.col("decision_id").desc())
    top = distinct.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= limit)
    return top.join(latest_rewards(rewards), "decision_id", "left").select(
        *PROFILE, "decision_id", "arm_chosen", "created_at", "reward", "rank"
    )


def customer_profiles(
    store: DataFrame, membership: DataFrame, counters: DataFrame, decisions: DataFrame, rewards: DataFrame, as_of, customers: list[str] | None = None
) -> DataFrame:
    """One row per profile that any of the tables knows: scores, segments, activity, last decision.

    Each table is first reduced to its profiles; one aggregate over their union
    then builds the row, so no table is joined to another.  Of several unexpired
    feature hashes of a profile, the one that expires last counts.
    """
    newest = store.groupBy("redis_key").agg(F.max(F.struct("expires_at", "fields")).alias("v")).select("redis_key", "v.*")
    loaded, made = load_features(newest, as_of), distinct_decisions(decisions)
    if customers is not None:
        loaded, membership, counters, made = (t.filter(F.col("customer_id").isin(customers)) for t in (loaded, membership, counters, made))
    scores = ["lifecycle_state", "clv_tier", "churn_risk_score", "discount_sensitivity", "preferred_send_hour"]
    total = F.when(F.col("metric_name") == "total_events_30d", F.struct("computed_at", "metric_value"))
    last = made.groupBy(*PROFILE).agg(
        F.max(F.struct("created_at", "decision_id", "arm_chosen")).alias("last"), F.count_distinct("decision_id").alias("decisions")
    )
    reward = latest_rewards(rewards).withColumnRenamed("decision_id", "last_id")
    last = last.withColumn("last_id", F.col("last.decision_id")).join(reward, "last_id", "left")
    parts = [
        loaded.select(*PROFILE, F.struct(*scores).alias("scores")),
        latest_segment_verdicts(membership).select(*PROFILE, F.when(F.col("in_segment") == 1, F.col("segment_name")).alias("segment")),
        counters.groupBy(*PROFILE).agg(F.max(total)["metric_value"].alias("total_events_30d")),
        last.select(*PROFILE, "decisions", F.struct("last.arm_chosen", "last.created_at", "reward").alias("last")),
    ]
    known = parts[0]
    for part in parts[1:]:
        known = known.unionByName(part, allowMissingColumns=True)
    return known.groupBy(*PROFILE).agg(
        F.max("scores").alias("scores"),
        F.array_sort(F.collect_set("segment")).alias("segments"),
        F.max("total_events_30d").alias("total_events_30d"),
        F.coalesce(F.max("decisions"), F.lit(0)).cast("bigint").alias("decisions"),
        F.max("last").alias("last"),
    ).select(
        *PROFILE, "scores.*", "segments", "total_events_30d", "decisions",
        F.col("last.arm_chosen").alias("last_arm"), F.col("last.created_at").alias("last_decided_at"), F.col("last.reward").alias("last_reward"),
    )


def recent_decisions(decisions: DataFrame, limit: int = 20) -> DataFrame:
    """The ``limit`` newest distinct decisions overall."""
    return (
        distinct_decisions(decisions, ("decision_id", *PROFILE, "arm_chosen", "feature_snapshot", "created_at"))
        .orderBy(F.col("created_at").desc(), F.col("decision_id").desc())
        .limit(limit)
        .select("decision_id", *PROFILE, "arm_chosen", "feature_snapshot", "created_at")
    )


def account_report(metrics: DataFrame, account: str | None = None) -> DataFrame:
    """Current metrics per account, ordered by account and metric name."""
    current = latest_account_metrics(metrics)
    if account is not None:
        current = current.filter(F.col("account_id") == account)
    return current.orderBy("account_id", "metric_name")


def dashboard_stats(features: DataFrame, membership: DataFrame, counters: DataFrame) -> DataFrame:
    """Profiles, non-empty segments, 24-hour events and 7-day revenue in one row."""
    profiles = features.agg(F.count(F.lit(1)).alias("profiles"))
    active = segment_counts(membership).agg(F.count(F.lit(1)).alias("active_segments"))
    wanted = counters.filter(F.col("metric_name").isin("total_events_24h", "purchase_amount_7d"))
    current = latest_counters(wanted)
    sums = current.agg(
        F.coalesce(F.sum(F.when(F.col("metric_name") == "total_events_24h", F.col("metric_value"))), F.lit(0.0)).alias("events_24h"),
        F.coalesce(F.sum(F.when(F.col("metric_name") == "purchase_amount_7d", F.col("metric_value"))), F.lit(0.0)).alias("revenue_7d"),
    )
    return one_row_join(profiles, active, sums).select("profiles", "active_segments", "events_24h", "revenue_7d")
