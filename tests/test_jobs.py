"""Jobs with side outputs: idempotent reruns and what they persist."""

from __future__ import annotations

import json
from collections import Counter
from datetime import timedelta

from pyspark.sql import functions as F

from tessera.functions.constants import SAMPLE_AS_OF
from tessera.plans import campaigns, decisions, ingest
from tessera.sources import store


def test_close_rewards_is_idempotent(spark, sf001):
    first = sorted(map(tuple, decisions.close_rewards(spark, sf001).collect()))
    second = sorted(map(tuple, decisions.close_rewards(spark, sf001).collect()))
    assert first and first == second
    logged = spark.read.parquet(store.table_path(spark, sf001, "reward_log"))
    assert logged.count() == logged.select("decision_id").distinct().count() == len(first)


def test_refit_policy_persists_posterior_and_weights(spark, sf001):
    got = {r["arm"]: r for r in decisions.refit_policy(spark, sf001).collect()}
    post = {r["arm"]: r for r in decisions.update_posteriors(spark, sf001).collect()}
    refit = {r["arm"]: r for r in decisions.refit_weights(spark, sf001).collect()}
    assert set(got) == set(post) == set(refit)
    for arm, r in got.items():
        assert (r["alpha"], r["beta"]) == (post[arm]["alpha"], post[arm]["beta"])
        assert r["weights"] == refit[arm]["weights"]


def test_campaign_decisions_are_logged_and_scheduled(spark, sf001):
    sends = campaigns.run_campaign_decisions(spark, sf001)
    rows = sends.collect()
    assert rows and all(r["arm"] != "no_send" for r in rows)
    logged = spark.read.parquet(store.table_path(spark, sf001, "decision_log"))
    eligible = campaigns.campaign_audience(spark, sf001).filter(F.col("reason").isNull())
    assert logged.count() == eligible.count()
    snapshot = json.loads(logged.first()["feature_snapshot"])
    assert len(snapshot) == 8
    again = sorted(map(tuple, campaigns.run_campaign_decisions(spark, sf001).collect()))
    assert again == sorted(map(tuple, rows))


def test_published_events_are_valid_and_grouped_by_customer(spark, sf001):
    out = ingest.publish_events(spark, sf001)
    assert out.filter(F.col("customer_id").isNull() | F.col("event_id").isNull()).count() == 0
    _assert_in_order(out)


def _assert_in_order(out) -> dict:
    """The files follow one another in the order of customers and time; returns the files of each customer."""
    place = F.struct("account_id", "customer_id", "timestamp")
    files = out.groupBy(F.input_file_name()).agg(F.min(place).alias("low"), F.max(place).alias("high"), F.collect_set("customer_id").alias("who")).collect()
    files.sort(key=lambda r: r.low)
    assert all(a.high <= b.low for a, b in zip(files, files[1:]))
    return Counter(name for r in files for name in r.who)


def test_events_of_a_heavy_customer_fill_several_files(spark, tmp_path):
    busy = F.when(F.col("id") % 5 < 2, "busy").otherwise(F.concat(F.lit("c"), F.col("id")))
    log = spark.range(8_000).select(F.col("id").cast("string").alias("event_id"), busy.alias("customer_id"), F.lit("shop").alias("account_id"), F.lit("page_viewed").alias("event_type"), (F.col("id") * 7919 % 8000).alias("timestamp"))
    log.write.parquet(f"{tmp_path}/customer_events.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # this log is small enough for one file
    try:
        assert _assert_in_order(ingest.publish_events(spark, str(tmp_path)))["busy"] >= 3
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_backfills_replace_their_version(spark, sf001):
    a = ingest.backfill_customer_counters(spark, sf001).count()
    b = ingest.backfill_customer_counters(spark, sf001).count()
    stored = spark.read.parquet(store.table_path(spark, sf001, "customer_counters"))
    assert a == b == stored.filter("job = 'backfill_customer_counters'").count()
    metrics = ingest.backfill_account_metrics(spark, sf001, SAMPLE_AS_OF)
    assert metrics.count() == 4 * metrics.select("account_id").distinct().count()


def test_jobs_of_one_instant_keep_the_rows_of_others(spark, data_root):
    folder = f"{data_root}/sf0.001"
    rows = lambda table: spark.read.parquet(store.table_path(spark, folder, table)).groupBy("job").count().rdd.collectAsMap()
    ingest.rebuild_profiles(spark, folder)
    ingest.publish_features(spark, folder)
    before = [rows(t) for t in ("customer_counters", "segment_membership", "feature_store")]
    for _ in range(2):  # a rerun adds nothing
        counted = ingest.backfill_customer_counters(spark, folder).count()
        refreshed = ingest.refresh_features(spark, folder).count()
        expired = ingest.expire_counters(spark, folder).count()
        ingest.refresh_segments(spark, folder)
    counters, verdicts, exported = (rows(t) for t in ("customer_counters", "segment_membership", "feature_store"))
    assert counters.pop("backfill_customer_counters") == counted and counters.pop("expire_counters") == expired > 0
    assert counters.pop("refresh_features") == 4 * refreshed and exported.pop("refresh_features") == refreshed > 0
    assert verdicts.pop("refresh_segments") == 7 * refreshed
    assert [counters, verdicts, exported] == before


def test_decisions_of_campaigns_are_rewarded_later(spark, data_root):
    folder = f"{data_root}/sf0.001"
    campaigns.run_campaign_decisions(spark, folder)
    logged = spark.read.parquet(store.table_path(spark, folder, "decision_log")).select("decision_id")
    later = decisions.close_rewards(spark, folder, SAMPLE_AS_OF + timedelta(days=4))
    assert logged.join(later, "decision_id", "left_anti").count() == 0 < logged.count()


def test_search_finds_customers_on_its_second_page(spark, sf001):
    page = campaigns.list_customers(spark, sf001).collect()
    assert [r.position for r in page] == list(range(51, 51 + len(page))) and len(page) > 0


def test_refresh_without_lookback_covers_every_profile(spark, sf001):
    from tessera.plans import profiles

    refreshed = ingest.refresh_features(spark, sf001, lookback_ms=None)
    full = profiles.customer_features(spark, sf001).drop("updated_at")
    assert sorted(map(tuple, refreshed.collect())) == sorted(map(tuple, full.collect()))
