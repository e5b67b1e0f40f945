"""Jobs that rebuild profiles, learn from logged decisions and encode events, on small made-up rows."""

from __future__ import annotations

import json
from datetime import timedelta

from record_decoder import decode_event
from rows import AS_OF, AS_OF_MS, DAY, HOUR, counters_df, event, events_df

from tessera.functions.constants import POLICY_FEATURES
from tessera.operators import campaigns, counters, reports
from tessera.plans import decisions, ingest
from tessera.sources import store
from tessera.sources.broker import encode_records

DECISION = "decision_id long, campaign_id string, account_id string, customer_id string, arm_chosen string, feature_snapshot string, created_at timestamp"
REWARD = "decision_id long, account_id string, customer_id string, arm_chosen string, reward double, created_at timestamp"
POLICY = "arm string, arm_order int, weights array<double>, alpha double, beta double"


def test_encoded_events_decode_to_their_fields(spark):
    rows = [
        event("purchase_made", HOUR, "kunde_ß", event_id="e1", campaign="c", product="", category="Café", amount=-12.34, subject="x" * 300 + "\U0001f600"),
        event("email_opened", 400 * DAY, event_id="", campaign="", category=""),
        event("cart_abandoned", event_id="e3", props=False),
        event("page_viewed", AS_OF_MS + 5, event_id="e4", amount=0.0),  # before 1970
        event("unsubscribed", event_id="e5"),
        event(None, event_id="e6"),
        event(event_id=None),
    ]
    got = encode_records(events_df(spark, rows)).collect()
    assert {r["topic"] for r in got} == {"customer-events"}
    assert bytes(got[0]["key"]).decode() == "kunde_ß" and bytes(got[0]["value"])[:5] == b"\0\0\0\0\x11"
    for record, row in zip(got, rows[:4], strict=True):
        campaign, product, category, amount, subject = row[5] or (None,) * 5
        assert decode_event(record["value"]) == (*row[:5], campaign or None, product, category or None, amount, subject)


def test_learning_cycle_is_repeatable_and_feeds_later_decisions(spark, tmp_path):
    made = AS_OF - timedelta(days=4)
    snapshot = json.dumps({POLICY_FEATURES[0]: 1.0})
    log = [(i, None, "a", f"c{i}", "mail", snapshot, made) for i in (1, 1, 2, 3)]
    folder = str(tmp_path)
    for table, rows, schema in (
        ("decision_log", log, DECISION),
        ("reward_log", [(3, "a", "c3", "mail", 0.1, AS_OF - timedelta(days=1))], REWARD),
        ("bandit_policy", [("mail", 0, [0.5] * 8, 1.0, 1.0), ("none", 1, [0.0] * 8, 2.0, 2.0)], POLICY),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{table}.parquet")
    events_df(spark, [event("purchase_made", 3 * DAY, "c1", "a")]).write.parquet(f"{folder}/customer_events.parquet")
    first = {r["arm"]: r for r in decisions.learn_from_decisions(spark, folder).collect()}
    again = {r["arm"]: r for r in decisions.learn_from_decisions(spark, folder).collect()}
    assert first == again
    mail = first["mail"]
    assert (mail["alpha"], mail["beta"], mail["samples"]) == (2.0, 2.0, 3)  # a purchase and a nothing
    # The two new rewards, 1 and 0, weigh double in x and y; the penalty adds 1.
    assert abs(mail["weights"][0] - (4 * 1.0 + 4 * 0.0 + 0.1) / (4 + 4 + 1 + 1)) < 1e-9
    assert first["none"]["weights"] == [0.0] * 8 and first["none"]["samples"] == 0
    later = decisions.current_policy(spark, folder, AS_OF + timedelta(hours=1)).collect()
    assert {r["arm"]: r["alpha"] for r in later} == {"mail": 2.0, "none": 2.0}
    assert {r["alpha"] for r in decisions.current_policy(spark, folder, AS_OF).collect()} == {1.0, 2.0}


def test_profiles_rebuilt_from_events(spark, tmp_path):
    rows = [event("purchase_made", 40 * DAY, "old", "a", campaign="x", amount=20.0)]
    rows += [event("purchase_made", DAY, "new", "a", amount=3000.0), event("email_opened", 2 * HOUR, "new", "a")]
    rows += [event("page_viewed", HOUR, "new", "b")] * 5 + [event("page_viewed", -HOUR, "future", "b")]
    events_df(spark, rows).write.parquet(f"{tmp_path}/customer_events.parquet")
    got = {(r["account_id"], r["customer_id"]): r for r in ingest.rebuild_profiles(spark, str(tmp_path)).collect()}
    assert set(got) == {("a", "old"), ("a", "new"), ("b", "new")}
    old, new, viewer = got["a", "old"], got["a", "new"], got["b", "new"]
    assert (old["days_since_last_purchase"], old["discount_sensitivity"], old["segments"]) == (40, 1.0, ["at_risk", "discount_sensitive"])
    assert (new["clv_tier"], new["preferred_send_hour"], new["segments"]) == ("vip", 22, ["recent_purchasers"])
    assert viewer["days_since_last_purchase"] == 999 and "active_browsers" in viewer["segments"]
    stored = spark.read.parquet(store.table_path(spark, str(tmp_path), "customer_counters"))
    assert stored.count() == stored.select("account_id", "customer_id", "metric_name").distinct().count()
    assert stored.filter("metric_name = 'total_purchases'").count() == 3
    assert spark.read.parquet(store.table_path(spark, str(tmp_path), "segment_membership")).count() == 21


def test_profile_page_joins_all_tables(spark):
    hours = lambda n: AS_OF - timedelta(hours=n)
    fields = lambda tier: [("clv_tier", tier), ("churn_risk_score", "0.4")]
    hashes = [("customer:a:x", fields("low"), hours(-1)), ("customer:a:x", fields("vip"), hours(-2)), ("customer:a:gone", fields("vip"), hours(1))]
    features = spark.createDataFrame(hashes, "redis_key string, fields array<struct<name string, value string>>, expires_at timestamp")
    verdicts = [("a", "x", "s2", 1, hours(1)), ("a", "x", "s1", 1, hours(1)), ("a", "x", "s3", 1, hours(2)), ("a", "x", "s3", 0, hours(1)), ("b", "x", "s1", 0, hours(1))]
    membership = spark.createDataFrame(verdicts, "account_id string, customer_id string, segment_name string, in_segment int, evaluated_at timestamp")
    counters = counters_df(spark, [("a", "x", "total_events_30d", 9.0, hours(3)), ("a", "x", "total_events_30d", 4.0, hours(2)), ("c", "y", "m", 1.0)])
    log = spark.createDataFrame([(i, None, "a", "x", f"arm{i}", "{}", hours(5)) for i in (1, 2, 2)], DECISION)
    rewards = spark.createDataFrame([(2, "a", "x", "arm2", r, hours(h)) for r, h in ((0.1, 3), (1.0, 2))], REWARD)
    tables = (features, membership, counters, log, rewards, AS_OF)
    got = {(r[0], r[1]): r for r in reports.customer_profiles(*tables).collect()}
    assert set(got) == {("a", "x"), ("b", "x"), ("c", "y")}
    x = got["a", "x"]
    assert (x["clv_tier"], x["segments"], x["total_events_30d"], x["decisions"]) == ("vip", ["s1", "s2"], 4.0, 2)
    assert (x["last_arm"], x["last_reward"]) == ("arm2", 1.0)
    y = got["c", "y"]
    assert (y["clv_tier"], y["segments"], y["total_events_30d"], y["decisions"], y["last_arm"]) == (None, [], None, 0, None)
    assert [tuple(r) for r in reports.customer_profiles(*tables, customers=["y"]).collect()] == [tuple(y)]


def test_policies_are_compared_on_observed_decisions(spark):
    made = AS_OF - timedelta(days=5)
    arms = {1: "email_10pct_discount", 2: "email_10pct_discount", 3: "no_send", 4: "no_send", 5: "no_send", 6: "no_send"}
    log = spark.createDataFrame([(i, None, "a", f"c{i}", arms[i], "{}", made) for i in (1, 1, 2, 3, 4, 5, 6)], DECISION)
    labels = [(1, "old"), (2, "old"), (3, "new"), (3, "new"), (4, "new"), (5, "new")]  # 6 has no policy
    rewards = [(i, "a", f"c{i}", arms[i], r, AS_OF) for i, r in ((1, 1.0), (2, 0.0), (3, 1.0), (4, 1.0), (6, 1.0))]  # 5 has no outcome
    bought = [event("purchase_made", 4 * DAY, f"c{i}", "a", amount=a) for i, a in ((1, 10.0), (3, 25.5), (4, 4.5), (5, 99.0))]
    got = campaigns.compare_policies(
        log, spark.createDataFrame(labels, "decision_id long, policy string"), spark.createDataFrame(rewards, REWARD), events_df(spark, bought), AS_OF, "old"
    )
    rows = {r["policy"]: r for r in got.collect()}
    old, new = rows["old"], rows["new"]
    assert (old["decisions"], old["conversions"], old["revenue"], old["discount_cost"], old["conversion_lift"]) == (2, 1, 10.0, 2.0, 0.0)
    assert (new["decisions"], new["conversions"], new["revenue"], new["discount_sends"]) == (2, 2, 30.0, 0)
    assert (new["conversion_lift"], new["revenue_lift"]) == (1.0, 2.0)


def test_huge_and_undefined_amounts(spark):
    rows = [event("purchase_made", HOUR, amount=a) for a in (1e14, 2e14, 0.5, float("nan"))]
    got = {r["metric_name"]: r["metric_value"] for r in counters.customer_counters(events_df(spark, rows), AS_OF).collect()}
    assert got["purchase_amount_7d"] == 3e14 + 0.5 and got["purchase_made_7d"] == 4.0
