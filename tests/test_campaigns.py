"""Campaign audiences, exclusion precedence, scheduled actions and segment detail on hand-made rows."""

from __future__ import annotations

from datetime import timedelta

import pytest
from rows import AS_OF
from shuffles import shuffled_rows

from tessera.operators import campaigns, reports
from tessera.plans import campaigns as jobs
from tessera.sources.tables import read_table

MEMBERSHIP = "account_id string, customer_id string, segment_name string, in_segment int, evaluated_at timestamp"
CAMPAIGNS = ("campaign_id string, account_id string, objective string, target_segments array<string>, exclusion_days int, "
             "exclude_vip boolean, exclude_recent_purchasers boolean")
DECISIONS = ("decision_id bigint, campaign_id string, account_id string, customer_id string, arm_chosen string, "
             "feature_snapshot string, created_at timestamp")
FEATURES = "account_id string, customer_id string, lifecycle_state string, clv_tier string, avg_order_value double"


def test_exclusion_precedence_and_vip_withholding(spark):
    t = AS_OF - timedelta(days=1)
    membership = spark.createDataFrame([
        ("m", c, "at_risk", 1, t) for c in ("c1", "c2", "c3", "c4", "c5")
    ] + [("m", "c3", "recent_purchasers", 1, t), ("m", "c4", "recent_purchasers", 1, t),
         ("m", "c6", "at_risk", 1, t - timedelta(days=1)), ("m", "c6", "at_risk", 0, t),
         ("other", "c1", "at_risk", 1, t)], MEMBERSHIP)
    camps = spark.createDataFrame([("k1", "m", "win_back", [], 3, True, True)], CAMPAIGNS)
    features = spark.createDataFrame([("m", "c1", "churned", "low", 0.0), ("m", "c5", "active", "vip", 0.0)], FEATURES)
    decisions = spark.createDataFrame([
        (1, None, "m", "c1", "sms_nudge", "{}", AS_OF - timedelta(days=2)),
        (2, None, "m", "c2", "no_send", "{}", AS_OF - timedelta(days=3)),
        (3, None, "m", "c3", "sms_nudge", "{}", AS_OF - timedelta(days=3, seconds=1)),
        (4, "k1", "m", "c5", "email_10pct_discount", "{}", AS_OF - timedelta(days=10)),
        (5, "k1", "m", "c3", "sms_nudge", "{}", AS_OF - timedelta(days=10)),
    ], DECISIONS)
    audience = campaigns.campaign_audience(camps, membership, features, decisions, AS_OF)
    got = {r["customer_id"]: r["reason"] for r in audience.collect()}
    assert got == {"c1": "suppressed", "c2": "recently_contacted", "c3": "recent_purchaser", "c4": "recent_purchaser", "c5": None}
    actions = campaigns.schedule_actions(audience, camps, decisions, features).collect()
    assert actions == []


def test_segment_detail_percent_and_rule_text(spark):
    t = AS_OF
    rows = [("m", "c1", "at_risk", 1, t), ("m", "c2", "at_risk", 0, t), ("m", "c3", "at_risk", 0, t),
            ("m", "c1", "holiday_shoppers_2025", 1, t)]
    got = {r["segment_name"]: r for r in reports.segment_detail(spark.createDataFrame(rows, MEMBERSHIP)).collect()}
    assert (got["at_risk"]["members"], got["at_risk"]["evaluated"], got["at_risk"]["percent"]) == (1, 3, 33.3)
    assert got["at_risk"]["rule"] and got["holiday_shoppers_2025"]["rule"] is None


def test_customer_activity_second_page(spark):
    rows = [("m", "c1", f"metric_{i:02d}", float(i), AS_OF - timedelta(minutes=i % 3)) for i in range(25)]
    counters = spark.createDataFrame(rows, "account_id string, customer_id string, metric_name string, metric_value double, computed_at timestamp")
    got = reports.customer_activity(counters, page=2, page_size=20).collect()
    ordered = sorted(rows, key=lambda r: (-(r[4].timestamp()), r[2]))
    assert [(r["metric_name"], r["rank"], r["total"]) for r in sorted(got, key=lambda r: r["rank"])] == [
        (r[2], 21 + i, 25) for i, r in enumerate(ordered[20:])
    ]


def test_suppression_is_exactly_churned_and_filters_by_account(spark):
    features = spark.createDataFrame(
        [("m", "c1", "churned", "low", 0.0), ("m", "c2", "Churned", "low", 0.0), ("n", "c3", "churned", "low", 0.0)], FEATURES
    )
    assert sorted(map(tuple, campaigns.suppression_list(features).collect())) == [("m", "c1"), ("n", "c3")]
    assert [tuple(r) for r in campaigns.suppression_list(features, account="n").collect()] == [("n", "c3")]


@pytest.mark.parametrize(
    "job, column, option",
    [
        (jobs.customer_scores, "customer_id", "customers"),
        (jobs.customer_activity, "customer_id", "customers"),
        (jobs.decision_history, "customer_id", "customers"),
        (jobs.campaign_summary, "account_id", "account"),
    ],
)
def test_lookups_equal_the_rows_of_the_whole_result(spark, data_root, job, column, option):
    folder = f"{data_root}/sf0.001"
    whole = job(spark, folder).collect()
    if column not in whole[0]:
        accounts = {r["campaign_id"]: r["account_id"] for r in read_table(spark, folder, "campaigns").collect()}
        owner = lambda row: accounts[row["campaign_id"]]
    else:
        owner = lambda row: row[column]
    wanted = owner(whole[len(whole) // 2])
    got = job(spark, folder, **{option: [wanted] if option == "customers" else wanted}).collect()
    assert sorted(map(repr, got)) == sorted(repr(r) for r in whole if owner(r) == wanted)


MANY = 60


@pytest.fixture(scope="module")
def many_campaigns(spark, tmp_path_factory):
    """Tables of one account whose ``MANY`` campaigns all target its ``MANY`` customers, with a decision for each customer."""
    folder = str(tmp_path_factory.mktemp("many"))
    t, names = AS_OF - timedelta(days=20), [f"c{i}" for i in range(MANY)]
    tables = {
        "campaigns": ([(f"k{i}", "m", "win_back", [], 3, False, False) for i in range(MANY)], CAMPAIGNS),
        "segment_membership": ([("m", c, "at_risk", 1, t) for c in names], MEMBERSHIP),
        "decision_log": ([(i, f"k{i}", "m", c, "sms_nudge", "{}", t) for i, c in enumerate(names)], DECISIONS),
        "reward_log": ([(i, 1.0, t) for i in range(MANY)], "decision_id bigint, reward double, created_at timestamp"),
        "feature_store": (
            [(f"customer:m:{c}", [("lifecycle_state", "churned" if c == "c0" else "active")], AS_OF + timedelta(days=1)) for c in names],
            "redis_key string, fields array<struct<name string, value string>>, expires_at timestamp",
        ),
        "bandit_policy": ([("sms_nudge", 0, [0.0] * 8, 1.0, 1.0)], "arm string, arm_order int, weights array<double>, alpha double, beta double"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "job, rows",
    [
        (jobs.run_campaign_decisions, MANY * (MANY - 1)),
        (jobs.campaign_audience, MANY * MANY),
        (jobs.schedule_actions, MANY - 1),
        (jobs.campaign_summary, 4 * MANY),
        (jobs.campaign_outcomes, MANY - 1),
    ],
)
def test_shuffles_grow_with_customers_not_with_customers_times_campaigns(spark, many_campaigns, job, rows):
    limits = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for name in limits:  # as for tables too large to broadcast
        spark.conf.set(name, "-1")
    try:
        found, shuffled = shuffled_rows(job(spark, many_campaigns))
        assert found == rows and shuffled < 20 * MANY
    finally:
        for name in limits:
            spark.conf.unset(name)
