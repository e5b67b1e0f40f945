"""Bandit scores, draws, decisions, posterior updates, ridge refit and reward attribution."""

from __future__ import annotations

import random
from datetime import timedelta

import numpy as np
from rows import AS_OF, HOUR

from tessera.operators import campaigns

POLICY_SCHEMA = "arm string, arm_order int, weights array<double>, alpha double, beta double"


def policy_df(spark, alpha=1.0, beta=1.0):
    arms = ["email_no_offer", "email_10pct_discount", "email_free_shipping", "sms_nudge", "no_send"]
    rng = np.random.default_rng(7)
    return spark.createDataFrame(
        [(a, i, [float(w) for w in rng.normal(0, 0.1, 8)], alpha + i, beta + 0.5 * i) for i, a in enumerate(arms)],
        POLICY_SCHEMA,
    )


def profiles_df(spark, n):
    rng = np.random.default_rng(3)
    rows = [("m", f"c{i:05d}", [float(v) for v in rng.random(8)]) for i in range(n)]
    return spark.createDataFrame(rows, "account_id string, customer_id string, x array<double>")


def decisions_df(spark, rows):
    return spark.createDataFrame(
        rows, "decision_id bigint, campaign_id string, account_id string, customer_id string, arm_chosen string, feature_snapshot string, created_at timestamp"
    )


def brute_force_rewards(decisions, outcome_events, as_of_ms):
    out = {}
    for d_id, cust, created in decisions:
        hi = min(created + 72 * HOUR, as_of_ms)
        kinds = {t for c, t, ts in outcome_events if c == cust and created < ts <= hi}
        out[d_id] = -0.5 if "unsubscribed" in kinds else 1.0 if "purchase_made" in kinds else 0.1 if "email_opened" in kinds else 0.0
    return out


def test_recent_contacts_and_audience_reasons(spark):
    profiles = spark.createDataFrame([("m", "c1"), ("m", "c2")], "account_id string, customer_id string")
    ds = decisions_df(spark, [(1, None, "m", "c1", "no_send", "{}", AS_OF - timedelta(days=7)),
                              (2, None, "m", "c1", "sms_nudge", "{}", AS_OF - timedelta(days=7)),
                              (3, None, "m", "c2", "sms_nudge", "{}", AS_OF - timedelta(days=7, milliseconds=1))])
    got = {r["customer_id"]: r for r in campaigns.recent_contacts(profiles, ds, AS_OF).collect()}
    assert got["c1"]["contacted"] and got["c1"]["last_arm"] == "sms_nudge"
    assert not got["c2"]["contacted"] and got["c2"]["last_arm"] is None


def test_no_send_counts_as_contact_unless_ignored(spark):
    profiles = spark.createDataFrame([("m", "c1")], "account_id string, customer_id string")
    ds = decisions_df(spark, [(1, None, "m", "c1", "no_send", "{}", AS_OF - timedelta(days=1))])
    assert campaigns.recent_contacts(profiles, ds, AS_OF).first()["contacted"]
    assert not campaigns.recent_contacts(profiles, ds, AS_OF, ignore_no_send=True).first()["contacted"]


def test_reward_log_appends_each_decision_once(spark, tmp_path):
    from tessera.sources.versioned import log_rewards

    schema = "decision_id bigint, account_id string, customer_id string, arm_chosen string, reward double, created_at timestamp"
    path = str(tmp_path / "rewards")
    first = spark.createDataFrame([(1, "m", "c", "sms_nudge", 1.0, AS_OF), (2, "m", "c", "sms_nudge", 0.0, AS_OF)], schema)
    empty = spark.createDataFrame([], schema)
    assert log_rewards(first, empty, path).count() == 2
    logged = spark.read.parquet(path)
    assert log_rewards(first, logged, path).count() == 0
    assert spark.read.parquet(path).count() == 2
