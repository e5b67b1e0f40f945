"""Builders for small hand-made input tables used by the tests."""

from __future__ import annotations

from datetime import datetime, timezone

EVENT_SCHEMA = (
    "event_id string, customer_id string, account_id string, event_type string, timestamp bigint, "
    "properties struct<campaign_id:string, product_id:string, product_category:string, amount:double, email_subject:string>"
)
COUNTER_SCHEMA = "account_id string, customer_id string, metric_name string, metric_value double, computed_at timestamp"
AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
AS_OF_MS = int(AS_OF.timestamp() * 1000)
HOUR = 3_600_000
DAY = 24 * HOUR


def event(event_type="email_opened", age_ms=0, customer="cust_001", account="merchant_001", event_id="e1",
          campaign=None, product=None, category=None, amount=None, subject=None, props=True):
    """One event row ``age_ms`` before the sample evaluation time."""
    properties = (campaign, product, category, amount, subject) if props else None
    return (event_id, customer, account, event_type, AS_OF_MS - age_ms, properties)


def events_df(spark, rows):
    return spark.createDataFrame(rows, EVENT_SCHEMA)


def counters_df(spark, rows):
    """Counter rows given as (account, customer, metric, value[, computed_at])."""
    full = [r if len(r) == 5 else (*r, AS_OF) for r in rows]
    return spark.createDataFrame(full, COUNTER_SCHEMA)
