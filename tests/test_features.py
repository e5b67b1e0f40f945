"""Feature vectors, tiers, churn risk, lifecycle states and segments on hand-made counters."""

from __future__ import annotations

from rows import AS_OF, counters_df

from tessera.operators import features, segments
from tessera.sources.feature_store import export_features, load_features


def vector(spark, metrics: dict, customer="c1"):
    rows = [("m1", customer, k, float(v)) for k, v in metrics.items()] or [("m1", customer, "unrelated_metric", 1.0)]
    return features.customer_features(counters_df(spark, rows), AS_OF).collect()[0]


def test_clv_tier_examples(spark):
    cases = [((1, 10), "low"), ((5, 20), "medium"), ((10, 100), "high"), ((10, 250), "vip"),
             ((0, 100), "low"), ((1, 50), "medium"), ((1, 49.99), "low")]
    for (count, value), tier in cases:
        v = vector(spark, {"purchase_made_30d": count, "purchase_amount_30d": count * value})
        assert v["clv_tier"] == tier, (count, value)


def test_churn_risk_examples(spark):
    # (days since purchase, 7-day open rate, 30-day purchases, tier) -> risk
    cases = [((10, 0.5, 3, 20), 0.0), ((91, 0.5, 3, 20), 0.4), ((181, 0.5, 3, 20), 0.7),
             ((10, 0.05, 3, 20), 0.2), ((200, 0.05, 0, 0), 0.9)]
    for (d, rate, purchases, value), risk in cases:
        opens = rate * 100
        v = vector(spark, {"days_since_last_purchase": d, "email_opened_7d": opens, "link_clicked_7d": 100 - opens,
                           "purchase_made_30d": purchases, "purchase_amount_30d": purchases * value})
        assert v["churn_risk_score"] == risk, (d, rate, purchases)


def test_churn_risk_high_tier_without_purchases(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(10, 0.5, 0, "vip"), (200, 0.05, 0, "high")], "d int, r double, p int, t string")
    got = [r[0] for r in df.select(features.churn_risk_col(F.col("d"), F.col("r"), F.col("p"), F.col("t"))).collect()]
    assert got == [0.1, 1.0]


def test_discount_sensitivity_examples(spark):
    for (with_campaign, total), expected in [((0, 0), 0.0), ((5, 5), 1.0), ((3, 6), 0.5), ((0, 10), 0.0)]:
        v = vector(spark, {"purchases_with_campaign_id": with_campaign, "total_purchases": total})
        assert v["discount_sensitivity"] == expected


def test_scoring_examples(spark):
    v = vector(spark, {"purchase_made_30d": 10, "purchase_amount_30d": 1000, "days_since_last_purchase": 15,
                       "email_opened_7d": 4, "link_clicked_7d": 6, "purchases_with_campaign_id": 3, "total_purchases": 10})
    assert (v["clv_tier"], v["churn_risk_score"], v["discount_sensitivity"]) == ("high", 0.0, 0.3)
    d = vector(spark, {})
    assert (d["clv_tier"], d["churn_risk_score"], d["discount_sensitivity"]) == ("low", 0.9, 0.0)
    assert (d["days_since_last_purchase"], d["preferred_send_hour"], d["lifecycle_state"]) == (999, 12, "churned")


def test_open_rate_rounds_half_up(spark):
    v = vector(spark, {"email_opened_7d": 1, "link_clicked_7d": 31})
    assert v["email_open_rate_7d"] == 0.0313


def test_lifecycle_recency_boundaries(spark):
    expected = {30: "active", 31: "lapsed", 90: "lapsed", 91: "lapsed", 180: "lapsed", 181: "churned", 999: "churned"}
    for d, state in expected.items():
        assert vector(spark, {"days_since_last_purchase": d})["lifecycle_state"] == state, d
    assert vector(spark, {"days_since_last_purchase": 60, "page_viewed_7d": 2})["lifecycle_state"] == "at_risk"
    assert vector(spark, {"days_since_last_purchase": 999, "email_opened_7d": 1})["lifecycle_state"] == "new"
    assert vector(spark, {"days_since_last_purchase": 120, "purchase_made_30d": 1})["lifecycle_state"] == "active"


def test_export_round_trip(spark, sf001):
    from tessera.sources.tables import read_table

    vectors = features.customer_features(read_table(spark, sf001, "customer_counters"), AS_OF)
    back = load_features(export_features(vectors, AS_OF), AS_OF)
    cols = [c for c in vectors.columns if c != "updated_at"]
    assert sorted(map(tuple, vectors.select(cols).collect())) == sorted(map(tuple, back.select(cols).collect()))


def test_load_features_strict_parsing(spark):
    from datetime import timedelta

    # Made-up hashes with dirty values.
    rows = [
        ("customer:shop.test:cust:with:colons", [("purchase_count_30d", "12.0"), ("avg_order_value", "nan"),
         ("churn_risk_score", "0.5"), ("lifecycle_state", "at_risk"), ("preferred_send_hour", "")], AS_OF + timedelta(hours=1)),
        ("customer:shop.test:expired", [("clv_tier", "vip")], AS_OF),
    ]
    df = spark.createDataFrame(rows, "redis_key string, fields array<struct<name:string,value:string>>, expires_at timestamp")
    got = load_features(df, AS_OF).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["account_id"], r["customer_id"]) == ("shop.test", "cust:with:colons")
    assert (r["purchase_count_30d"], r["avg_order_value"], r["churn_risk_score"]) == (0, 0.0, 0.5)
    assert (r["preferred_send_hour"], r["days_since_last_purchase"], r["lifecycle_state"], r["clv_tier"]) == (12, 999, "at_risk", "low")


def test_segment_rules_and_verdict_shape(spark):
    rows = [("m1", "c1", "email_opened_7d", 3.0), ("m1", "c1", "days_since_last_purchase", 999.0),
            ("m1", "c2", "purchase_made_30d", 1.0), ("m1", "c2", "days_since_last_purchase", 45.0),
            ("m2", "c1", "clv_tier", 4.0), ("m2", "c1", "days_since_last_purchase", 61.0)]
    verdicts = segments.evaluate_from_counters(counters_df(spark, rows), AS_OF)
    got = {(r["account_id"], r["customer_id"], r["segment_name"]): r["in_segment"] for r in verdicts.collect()}
    assert len(got) == 3 * 7
    assert got[("m1", "c1", "high_engagers")] == 1 and got[("m1", "c1", "at_risk")] == 1
    assert got[("m1", "c2", "at_risk")] == 0
    assert got[("m2", "c1", "vip_lapsed")] == 1 and got[("m2", "c1", "at_risk")] == 1
    one = segments.evaluate_from_counters(counters_df(spark, rows[:1]), AS_OF)
    assert one.count() == 7
    assert segments.evaluate_from_counters(counters_df(spark, []), AS_OF).count() == 0


def test_incremental_equals_full_for_changed_profiles(spark, sf001):
    from pyspark.sql import functions as F

    from tessera.sources.tables import read_table

    counter_rows = read_table(spark, sf001, "customer_counters")
    merged = segments.incremental_segments(counter_rows, read_table(spark, sf001, "segment_membership"), AS_OF)
    changed = features.changed_profiles(counter_rows, AS_OF)
    full = segments.evaluate_from_counters(counter_rows, AS_OF).join(changed, ["account_id", "customer_id"], "left_semi")
    mine = merged.join(changed, ["account_id", "customer_id"], "left_semi").filter(F.col("evaluated_at") == F.lit(AS_OF))
    key = ["account_id", "customer_id", "segment_name", "in_segment"]
    assert sorted(map(tuple, full.select(key).collect())) == sorted(map(tuple, mine.select(key).collect()))


def test_latest_version_ties_take_the_greater_value(spark):
    from tessera.sources.versioned import latest_counters

    rows = [("m", "c", "x", 1.0, AS_OF), ("m", "c", "x", 5.0, AS_OF), ("m", "c", "x", 9.0, AS_OF.replace(year=2025)),
            ("m", "c", "x", 5.0, AS_OF)]
    got = latest_counters(counters_df(spark, rows)).collect()
    assert len(got) == 1 and got[0]["metric_value"] == 5.0


def test_customer_search_pages_match_python(spark, sf001):
    from tessera.operators.reports import list_customers
    from tessera.sources.tables import read_table

    loaded = load_features(read_table(spark, sf001, "feature_store"), AS_OF)
    rows = loaded.select("account_id", "customer_id", "lifecycle_state", "clv_tier").collect()
    matches = sorted((r for r in rows if "cust_00000002" in r["customer_id"].lower()), key=lambda r: (r["customer_id"], r["account_id"]))
    assert len(matches) > 10
    for page in (1, 2, 3):
        got = [tuple(r) for r in list_customers(loaded, "CUST_00000002", page=page, page_size=5).collect()]
        want = [(r["account_id"], r["customer_id"], r["lifecycle_state"], r["clv_tier"], (page - 1) * 5 + i + 1, len(matches))
                for i, r in enumerate(matches[(page - 1) * 5: page * 5])]
        assert sorted(got) == sorted(want)
