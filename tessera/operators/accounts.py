"""Account-level metrics: event volume, opens, active customers and revenue.

Each job is one hash aggregate per account followed by an unpivot into
(metric_name, metric_value) rows.  Exact distinct customers are computed by
Spark's two-phase distinct aggregation (deduplicated per map task before the
shuffle); ``approx_active_customers`` swaps in a HyperLogLog++ sketch whose
state is a few kilobytes per account, for tenants too large for exact counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import to_epoch_ms, ts_lit
from tessera.functions.constants import ACCOUNT_METRICS, DAY_MS, HOUR_MS
from tessera.operators.counters import amount_units, event_parts, from_units
from tessera.operators.validation import counted_events


def _unpivot(agg: DataFrame, as_of_ms: int) -> DataFrame:
    return agg.select(
        "account_id",
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(m).alias("metric_name"), F.col(m).cast("double").alias("metric_value"))
                    for m in ACCOUNT_METRICS
                ]
            )
        ),
    ).withColumn("computed_at", ts_lit(as_of_ms))


def account_totals(events: DataFrame, as_of) -> DataFrame:
    """Four all-time totals per account under the account metric names.

    events_per_hour = all counted events, sends_today = opens, active_customers_7d =
    exact distinct customers, revenue_7d = purchase amounts (0 when none); no time
    filter is applied.
    """
    is_purchase = F.col("event_type") == "purchase_made"
    agg = counted_events(events).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("events_per_hour"),
        F.count_if(F.col("event_type") == "email_opened").alias("sends_today"),
        F.count_distinct("customer_id").alias("active_customers_7d"),
        from_units(F.coalesce(F.sum(F.when(is_purchase, amount_units(F.col("properties.amount")))), F.lit(0))).alias("revenue_7d"),
    )
    return _unpivot(agg, to_epoch_ms(as_of))


def account_period_metrics(events: DataFrame, as_of) -> DataFrame:
    """The four account metrics over the periods their names state, at ``as_of``.

    Last hour of events; opens since the start of the UTC day of ``as_of``;
    distinct customers and purchase revenue over the last 7 days.
    """
    return period_metrics_of_parts(event_parts(events), as_of)


def period_metrics_of_parts(parts: DataFrame, as_of) -> DataFrame:
    """The metrics of :func:`account_period_metrics` from addable parts of events."""
    as_of_ms = to_epoch_ms(as_of)
    day_start = as_of_ms - as_of_ms % DAY_MS
    ts = F.col("timestamp")
    age = F.lit(as_of_ms) - ts
    last_hour = (age >= 0) & (age <= HOUR_MS)
    last_week = (age >= 0) & (age <= 7 * DAY_MS)
    today = (ts >= F.lit(day_start)) & (ts <= F.lit(as_of_ms))
    number = lambda inside: F.sum(F.when(inside, F.col("events")).otherwise(0))
    agg = parts.groupBy("account_id").agg(
        number(last_hour).alias("events_per_hour"),
        number(today & (F.col("event_type") == "email_opened")).alias("sends_today"),
        F.count_distinct(F.when(last_week, F.col("customer_id"))).alias("active_customers_7d"),
        from_units(F.coalesce(F.sum(F.when(last_week, F.col("units"))), F.lit(0))).alias("revenue_7d"),
    )
    return _unpivot(agg, as_of_ms)


def approx_active_customers(events: DataFrame, as_of, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per account over the last 7 days (HyperLogLog++)."""
    as_of_ms = to_epoch_ms(as_of)
    recent = counted_events(events).filter(
        (F.col("timestamp") >= F.lit(as_of_ms - 7 * DAY_MS)) & (F.col("timestamp") <= F.lit(as_of_ms))
    )
    return recent.groupBy("account_id").agg(
        F.approx_count_distinct("customer_id", rsd).alias("active_customers_7d")
    )
