"""Ingestion jobs on made-up input folders: webhooks and broker records."""

from __future__ import annotations

import base64
import hashlib
import hmac
import json
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from rows import AS_OF, DAY, counters_df, event, events_df
from test_broker import encode

from tessera.plans import ingest

# A made-up signing secret for the test.
SECRET = "test_secret_not_real"


def sign(body: str) -> str:
    return base64.b64encode(hmac.new(SECRET.encode(), body.encode(), hashlib.sha256).digest()).decode()


def test_broker_ingestion_is_exactly_once_across_reruns(spark, tmp_path):
    good = [encode(f"e{i}", "c1", "shop", "page_viewed", 1_796_000_000_000 + i) for i in range(5)]
    values = good + [good[0], b"\x00\x00\x00\x00\x11", None]
    offsets = [0, 1, 2, 3, 4, 0, 5, 6]
    stamp = datetime(2026, 11, 30, tzinfo=timezone.utc)
    table = pa.table({
        "key": [b"c1"] * len(values), "value": values, "topic": ["events"] * len(values),
        "partition": pa.array([0] * len(values), pa.int32()), "offset": offsets,
        "timestamp": pa.array([stamp] * len(values), pa.timestamp("us", tz="UTC")),
        "timestamp_type": pa.array([0] * len(values), pa.int32()),
    })
    folder = tmp_path / "in"
    folder.mkdir()
    pq.write_table(table, folder / "event_messages.parquet")
    first = sorted((r["partition"], r["offset"], r["event_id"]) for r in ingest.ingest_broker_events(spark, str(folder)).collect())
    again = sorted((r["partition"], r["offset"], r["event_id"]) for r in ingest.ingest_broker_events(spark, str(folder)).collect())
    assert first == [(0, i, f"e{i}") for i in range(5)]
    assert again == first


def test_lagging_partition_and_copies_in_later_files(spark, tmp_path):
    folder = tmp_path / "in" / "event_messages.parquet"
    folder.mkdir(parents=True)

    def add(name, rows):  # rows of (partition, offset, days before the newest)
        stamps = [datetime(2026, 11, 30, tzinfo=timezone.utc) - timedelta(days=d) for _, _, d in rows]
        pq.write_table(pa.table({
            "key": [b"c1"] * len(rows), "value": [encode(f"e{p}-{o}", "c1", "shop", "page_viewed", 1_796_000_000_000) for p, o, _ in rows],
            "topic": ["events"] * len(rows), "partition": pa.array([p for p, _, _ in rows], pa.int32()), "offset": [o for _, o, _ in rows],
            "timestamp": pa.array(stamps, pa.timestamp("us", tz="UTC")), "timestamp_type": pa.array([0] * len(rows), pa.int32()),
        }), folder / name)

    def run():
        return sorted((r["partition"], r["offset"]) for r in ingest.ingest_broker_events(spark, str(tmp_path / "in")).collect())

    add("a.parquet", [(0, 7, 0), (0, 8, 0)])
    assert run() == [(0, 7), (0, 8)]
    add("b.parquet", [(1, 7, 30), (0, 8, 0), (0, 9, 0)])
    assert run() == [(0, 7), (0, 8), (0, 9), (1, 7)]


def test_counters_without_events_expire(spark, tmp_path):
    stored = [
        ("merchant_001", "gone", "email_opened_7d", 3.0, AS_OF - timedelta(days=9)),
        ("merchant_001", "gone", "clv_tier", 3.0, AS_OF - timedelta(days=9)),
        ("merchant_001", "gone", "page_viewed_1h", 0.0, AS_OF - timedelta(days=9)),
        ("merchant_001", "gone", "page_viewed_24h", 2.0, AS_OF),
        ("merchant_001", "here", "email_opened_7d", 3.0, AS_OF - timedelta(days=9)),
    ]
    counters_df(spark, stored).write.parquet(str(tmp_path / "customer_counters.parquet"))
    events_df(spark, [event("email_opened", DAY, "here")]).write.parquet(str(tmp_path / "customer_events.parquet"))
    for _ in range(2):  # a rerun replaces its own version
        rows = ingest.expire_counters(spark, str(tmp_path)).collect()
        assert [(r.customer_id, r.metric_name, r.metric_value) for r in rows] == [("gone", "email_opened_7d", 0.0)]
    assert ingest.expire_counters(spark, str(tmp_path), AS_OF + timedelta(hours=1)).select("metric_name").collect() == [("page_viewed_24h",)]
