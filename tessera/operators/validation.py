"""Event validation: which rows count, and why the others are quarantined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.constants import EVENT_TYPES


def is_counted(event_types: Sequence[str] = EVENT_TYPES) -> Column:
    """Rows the aggregation jobs count: profile keys and time present, known type."""
    return (
        F.col("customer_id").isNotNull()
        & F.col("account_id").isNotNull()
        & F.col("timestamp").isNotNull()
        & F.col("event_type").isin(*event_types)
    )


def counted_events(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Events the counters, metrics and rewards use (exact, case-sensitive types)."""
    return events.filter(is_counted(event_types))


def rejection_reason(event_types: Sequence[str] = EVENT_TYPES, ts_col: str = "timestamp") -> Column:
    """First failing check of an event row, or null when the row is valid."""

    def missing(c: str) -> Column:
        return F.col(c).isNull() | (F.col(c) == "")

    return (
        F.when(missing("event_id"), F.lit("missing_event_id"))
        .when(missing("customer_id"), F.lit("missing_customer_id"))
        .when(missing("account_id"), F.lit("missing_account_id"))
        .when(F.col(ts_col).isNull(), F.lit("missing_timestamp"))
        .when(~F.coalesce(F.col("event_type").isin(*event_types), F.lit(False)), F.lit("bad_event_type"))
    )


def validate_events(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> DataFrame:
    """Every input row with ``valid`` and ``reason`` (null when valid); repeats kept."""
    return events.withColumn("reason", rejection_reason(event_types)).withColumn(
        "valid", F.col("reason").isNull()
    )


def split_valid(events: DataFrame, event_types: Sequence[str] = EVENT_TYPES) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with their reason)."""
    labelled = validate_events(events, event_types)
    good = labelled.filter(F.col("valid")).drop("reason", "valid")
    bad = labelled.filter(~F.col("valid")).drop("valid")
    return good, bad
