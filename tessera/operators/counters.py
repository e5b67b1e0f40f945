"""Trailing-window counters per customer profile.

An event is inside window ``w`` when ``0 <= as_of - timestamp <= len(w)``.  The
windows nest, so every counter job first restricts the scan to the longest
window (a range filter on the raw epoch-millisecond column that reaches the
parquet reader), then counts all windows in a single hash aggregate with
conditional counts.  Partial aggregation runs before the shuffle, so a hot
customer costs one row per map task in the exchange.

``customer_counters`` computes every metric family (type, campaign, category,
amount, total) in one aggregate with grouping sets: one scan, one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.columns import blank_to_null, to_epoch_ms, ts_lit
from tessera.functions.constants import DAY_MS, MAX_RECENCY_DAYS, NEVER_PURCHASED, WINDOWS
from tessera.operators.validation import counted_events

PROFILE = ("account_id", "customer_id")

# Money is summed exactly as whole units of 1e-5, so sums do not depend on the order
# of the rows.  Single amounts may reach 1e23; what is no such number counts as missing.
AMOUNT_SCALE = 100_000


def amount_units(amount: Column) -> Column:
    """An amount as a whole number of 1e-5 units."""
    return F.round(amount * F.lit(float(AMOUNT_SCALE))).try_cast("decimal(28,0)")


def from_units(units: Column) -> Column:
    """A sum of 1e-5 units back as a double amount."""
    return (units / F.lit(float(AMOUNT_SCALE))).cast("double")


def keep_entries(df: DataFrame, keys, entries) -> DataFrame:
    """Unpivot an array of structs with a boolean ``keep`` field into rows, keeping the flagged ones.

    ``inline`` followed by a plain filter stays in generated code (a lambda
    ``filter`` over the array would be interpreted row by row).
    """
    return df.select(*keys, F.inline(F.array(*entries))).filter(F.col("keep")).drop("keep")


def windowed_events(events: DataFrame, as_of, windows=WINDOWS, include_future: bool = False) -> DataFrame:
    """Counted events inside the longest window, with ``age_ms``.

    Events stamped after ``as_of`` are excluded unless ``include_future``, in
    which case they enter every window (their age is negative), as a stream
    that tests age only on arrival would count them.
    """
    as_of_ms = to_epoch_ms(as_of)
    longest = max(ms for _, ms in windows)
    in_range = F.col("timestamp") >= F.lit(as_of_ms - longest)
    if not include_future:
        in_range = in_range & (F.col("timestamp") <= F.lit(as_of_ms))
    return counted_events(events).filter(in_range).withColumn("age_ms", F.lit(as_of_ms) - F.col("timestamp"))


def _in_window(ms: int) -> Column:
    return F.col("age_ms") <= F.lit(ms)


def _purchase_amount() -> Column:
    return F.when(F.col("event_type") == "purchase_made", amount_units(F.col("properties.amount")))


def _window_counts(df: DataFrame, keys: Sequence[str], windows=WINDOWS) -> DataFrame:
    """One row per key and window with ``event_count >= 1``."""
    agg = df.groupBy(*keys).agg(*[F.count_if(_in_window(ms)).alias(f"n_{w}") for w, ms in windows])
    entries = [
        F.struct((F.col(f"n_{w}") > 0).alias("keep"), F.lit(w).alias("window"), F.col(f"n_{w}").alias("event_count"))
        for w, _ in windows
    ]
    return keep_entries(agg, list(keys), entries)


def fan_out_increments(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Each event expanded into one (metric, increment) row per fitting window and family.

    An open without properties that fits all five windows gives ten rows; a
    purchase with campaign, category and amount gives up to twenty-five.
    """
    df = windowed_events(events, as_of, windows).select(
        "event_id",
        "account_id",
        "customer_id",
        "event_type",
        "age_ms",
        blank_to_null(F.col("properties.campaign_id")).alias("campaign_id"),
        blank_to_null(F.col("properties.product_category")).alias("category"),
        F.when(F.col("event_type") == "purchase_made", F.col("properties.amount")).alias("amount"),
    )
    t = F.col("event_type")
    candidates = []
    for w, ms in windows:
        fits = _in_window(ms)
        candidates += [
            F.struct(fits.alias("keep"), F.concat(t, F.lit(f"_{w}")).alias("metric_name"), F.lit(1.0).alias("increment")),
            F.struct(fits.alias("keep"), F.lit(f"total_events_{w}").alias("metric_name"), F.lit(1.0).alias("increment")),
            F.struct(
                (fits & F.col("campaign_id").isNotNull()).alias("keep"),
                F.concat(t, F.lit("_campaign_"), F.col("campaign_id"), F.lit(f"_{w}")).alias("metric_name"),
                F.lit(1.0).alias("increment"),
            ),
            F.struct(
                (fits & F.col("category").isNotNull()).alias("keep"),
                F.concat(t, F.lit("_category_"), F.col("category"), F.lit(f"_{w}")).alias("metric_name"),
                F.lit(1.0).alias("increment"),
            ),
            F.struct(
                (fits & F.col("amount").isNotNull()).alias("keep"),
                F.lit(f"purchase_amount_{w}").alias("metric_name"),
                F.col("amount").alias("increment"),
            ),
        ]
    return keep_entries(df, ["event_id", "account_id", "customer_id"], candidates).select(
        "event_id", "account_id", "customer_id", "metric_name", "increment"
    )


def event_parts(events: DataFrame, *more: str) -> DataFrame:
    """Counted events as addable parts: what identifies their counters, and ``events``, ``amounts`` and ``units``.

    ``events`` is the number of events, ``amounts`` how many of them are purchases with
    an amount, ``units`` the sum of these.  Parts of one key and time may be added up.
    ``more`` names further columns to keep.
    """
    amount = _purchase_amount()
    return counted_events(events).select(
        *PROFILE,
        "event_type",
        blank_to_null(F.col("properties.campaign_id")).alias("campaign_id"),
        blank_to_null(F.col("properties.product_category")).alias("category"),
        "timestamp",
        F.lit(1).cast("bigint").alias("events"),
        F.when(amount.isNotNull(), 1).otherwise(0).cast("bigint").alias("amounts"),
        amount.alias("units"),
        *more,
    )


def customer_counters(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """All counter families per (account, customer, metric) at ``as_of``.

    Counters without events have no row.
    """
    as_of_ms = to_epoch_ms(as_of)
    longest = max(ms for _, ms in windows)
    return counters_of_parts(event_parts(events.filter(F.col("timestamp").between(as_of_ms - longest, as_of_ms))), as_of, windows)


def counters_of_parts(parts: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """All counter families from addable ``parts``, none of which is later than ``as_of``.

    One grouping-sets aggregate produces the type, campaign, category and total
    families; the purchase amount family comes from the type set.
    """
    as_of_ms = to_epoch_ms(as_of)
    base = parts.withColumn("age_ms", F.lit(as_of_ms) - F.col("timestamp"))
    aggs = []
    for w, ms in windows:
        aggs.append(F.sum(F.when(_in_window(ms), F.col("events")).otherwise(0)).alias(f"n_{w}"))
        aggs.append(F.sum(F.when(_in_window(ms), F.col("amounts")).otherwise(0)).alias(f"na_{w}"))
        aggs.append(F.sum(F.when(_in_window(ms), F.col("units"))).alias(f"s_{w}"))
    sets = [
        [F.col("account_id"), F.col("customer_id"), F.col("event_type")],
        [F.col("account_id"), F.col("customer_id"), F.col("event_type"), F.col("campaign_id")],
        [F.col("account_id"), F.col("customer_id"), F.col("event_type"), F.col("category")],
        [F.col("account_id"), F.col("customer_id")],
    ]
    grouped = base.groupingSets(
        sets, "account_id", "customer_id", "event_type", "campaign_id", "category"
    ).agg(*aggs, F.grouping_id().alias("gid"))
    # grouping_id bits follow the grouping columns (event_type, campaign_id, category)
    # after the two profile keys: 0b011 type set, 0b001 campaign set, 0b010 category set,
    # 0b111 profile set.
    gid = F.col("gid")
    t = F.col("event_type")
    entries = []
    for w, _ in windows:
        n = F.col(f"n_{w}").cast("double")
        entries += [
            F.struct(
                ((gid == 3) & (F.col(f"n_{w}") > 0)).alias("keep"),
                F.concat(t, F.lit(f"_{w}")).alias("metric_name"),
                n.alias("metric_value"),
            ),
            F.struct(
                ((gid == 3) & (t == "purchase_made") & (F.col(f"na_{w}") > 0)).alias("keep"),
                F.lit(f"purchase_amount_{w}").alias("metric_name"),
                from_units(F.col(f"s_{w}")).alias("metric_value"),
            ),
            F.struct(
                ((gid == 1) & F.col("campaign_id").isNotNull() & (F.col(f"n_{w}") > 0)).alias("keep"),
                F.concat(t, F.lit("_campaign_"), F.col("campaign_id"), F.lit(f"_{w}")).alias("metric_name"),
                n.alias("metric_value"),
            ),
            F.struct(
                ((gid == 2) & F.col("category").isNotNull() & (F.col(f"n_{w}") > 0)).alias("keep"),
                F.concat(t, F.lit("_category_"), F.col("category"), F.lit(f"_{w}")).alias("metric_name"),
                n.alias("metric_value"),
            ),
            F.struct(
                ((gid == 7) & (F.col(f"n_{w}") > 0)).alias("keep"),
                F.lit(f"total_events_{w}").alias("metric_name"),
                n.alias("metric_value"),
            ),
        ]
    return keep_entries(grouped, ["account_id", "customer_id"], entries).select(
        "account_id",
        "customer_id",
        "metric_name",
        "metric_value",
        ts_lit(as_of_ms).alias("computed_at"),
    )


def expired_counters(current: DataFrame, alive: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """A zero at ``as_of`` for each non-zero window counter of ``current`` that is older and not in ``alive``."""
    keys = ["account_id", "customer_id", "metric_name"]
    now = ts_lit(to_epoch_ms(as_of))
    is_window = F.col("metric_name").rlike(f"_({'|'.join(w for w, _ in windows)})$")
    old = current.filter(is_window & (F.col("metric_value") != 0) & (F.col("computed_at") < now))
    return old.join(alive.select(*keys), keys, "left_anti").select(*keys, F.lit(0.0).alias("metric_value"), now.alias("computed_at"))


def event_type_counters(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Events per (profile, event type, window)."""
    df = windowed_events(events, as_of, windows)
    return _window_counts(df, ["account_id", "customer_id", "event_type"], windows)


def campaign_counters(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Events per (profile, event type, campaign, window), campaign-tagged events only."""
    df = windowed_events(events, as_of, windows).withColumn(
        "campaign_id", F.col("properties.campaign_id")
    ).filter(F.col("campaign_id") != "")
    return _window_counts(df, ["account_id", "customer_id", "event_type", "campaign_id"], windows)


def category_counters(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Events per (profile, event type, product category, window); categories verbatim."""
    df = windowed_events(events, as_of, windows).withColumn(
        "product_category", F.col("properties.product_category")
    ).filter(F.col("product_category") != "")
    return _window_counts(df, ["account_id", "customer_id", "event_type", "product_category"], windows)


def purchase_amounts(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Sum of purchase amounts per (profile, window); zeros and negatives included."""
    df = windowed_events(events, as_of, windows).filter(
        (F.col("event_type") == "purchase_made") & F.col("properties.amount").isNotNull()
    ).withColumn("amount", amount_units(F.col("properties.amount")))
    agg = df.groupBy("account_id", "customer_id").agg(
        *[F.count_if(_in_window(ms)).alias(f"n_{w}") for w, ms in windows],
        *[F.sum(F.when(_in_window(ms), F.col("amount"))).alias(f"s_{w}") for w, ms in windows],
    )
    long = agg.select(
        "account_id",
        "customer_id",
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(w).alias("window"),
                        F.col(f"n_{w}").alias("n"),
                        from_units(F.col(f"s_{w}")).alias("amount_sum"),
                    )
                    for w, _ in windows
                ]
            )
        ),
    )
    return long.filter(F.col("n") > 0).select("account_id", "customer_id", "window", "amount_sum")


def total_event_counters(events: DataFrame, as_of, windows=WINDOWS) -> DataFrame:
    """Events of any valid type per (profile, window)."""
    df = windowed_events(events, as_of, windows)
    return _window_counts(df, ["account_id", "customer_id"], windows)


def profile_history(events: DataFrame, as_of) -> DataFrame:
    """Per profile, over counted events up to ``as_of``: purchase recency and totals,
    and the preferred send hour, in one aggregate.

    ``days_since_last_purchase`` is whole days since the newest purchase, capped
    at 998, and 999 when the profile never bought.  ``preferred_send_hour`` is the
    UTC hour holding the most opens, the lowest hour winning a tie, 12 without
    opens.  Opens per hour are 24 conditional counts in the same aggregate, so no
    second shuffle is needed to pick the hour.
    """
    as_of_ms = to_epoch_ms(as_of)
    df = counted_events(events).filter(F.col("timestamp") <= F.lit(as_of_ms))
    is_purchase = F.col("event_type") == "purchase_made"
    is_open = F.col("event_type") == "email_opened"
    hour = F.pmod(F.floor(F.col("timestamp") / F.lit(3_600_000)), F.lit(24)).cast("int")
    agg = df.groupBy("account_id", "customer_id").agg(
        F.max(F.when(is_purchase, F.col("timestamp"))).alias("last_purchase_ms"),
        F.count_if(is_purchase).alias("total_purchases"),
        F.count_if(is_purchase & (F.col("properties.campaign_id") != "")).alias("purchases_with_campaign_id"),
        *[F.count_if(is_open & (hour == h)).alias(f"h{h}") for h in range(24)],
    )
    opens = F.array(*[F.col(f"h{h}") for h in range(24)])
    best = F.array_max(opens)
    days = F.floor((F.lit(as_of_ms) - F.col("last_purchase_ms")) / F.lit(DAY_MS))
    return agg.select(
        "account_id",
        "customer_id",
        F.when(F.col("last_purchase_ms").isNull(), F.lit(NEVER_PURCHASED))
        .otherwise(F.least(days, F.lit(MAX_RECENCY_DAYS)))
        .cast("int")
        .alias("days_since_last_purchase"),
        "total_purchases",
        "purchases_with_campaign_id",
        F.when(best > 0, (F.array_position(opens, best) - 1).cast("int"))
        .otherwise(F.lit(12))
        .alias("preferred_send_hour"),
    )


def purchase_history(events: DataFrame, as_of) -> DataFrame:
    """Days since the last purchase, total purchases and campaign-tagged purchases."""
    return profile_history(events, as_of).select(
        "account_id", "customer_id", "days_since_last_purchase", "total_purchases", "purchases_with_campaign_id"
    )


def history_counters(events: DataFrame, as_of) -> DataFrame:
    """The purchase history and send hour of each profile as counter rows, which features read."""
    names = ("days_since_last_purchase", "total_purchases", "purchases_with_campaign_id", "preferred_send_hour")
    entries = [F.struct(F.lit(n).alias("metric_name"), F.col(n).cast("double").alias("metric_value")) for n in names]
    rows = profile_history(events, as_of).select("account_id", "customer_id", F.inline(F.array(*entries)))
    return rows.withColumn("computed_at", ts_lit(to_epoch_ms(as_of)))


def preferred_send_hour(events: DataFrame, as_of) -> DataFrame:
    """UTC hour in which each profile most often opens emails."""
    return profile_history(events, as_of).select("account_id", "customer_id", "preferred_send_hour")


def discount_sensitivity(events: DataFrame, as_of) -> DataFrame:
    """Share of a profile's purchases that carried a campaign, capped at 1, 4 decimals."""
    h = profile_history(events, as_of)
    share = F.when(
        F.col("total_purchases") > 0,
        F.round(F.least(F.lit(1.0), F.col("purchases_with_campaign_id") / F.col("total_purchases")), 4),
    ).otherwise(F.lit(0.0))
    return h.select("account_id", "customer_id", share.alias("discount_sensitivity"))


def segment_inputs(events: DataFrame, as_of, metrics) -> DataFrame:
    """One wide row per profile with the named ``{type}_{window}`` counts and the
    purchase history, straight from the event log in a single aggregate.

    ``metrics`` are names like ``email_opened_7d`` (``purchase_amount_30d`` sums
    amounts).  Counts are 0 rather than absent, which rules treat alike.
    """
    as_of_ms = to_epoch_ms(as_of)
    windows = dict(WINDOWS)
    df = counted_events(events).filter(F.col("timestamp") <= F.lit(as_of_ms)).withColumn(
        "age_ms", F.lit(as_of_ms) - F.col("timestamp")
    )
    aggs = []
    for name in metrics:
        prefix, w = name.rsplit("_", 1)
        inside = _in_window(windows[w])
        if prefix == "purchase_amount":
            units = F.sum(F.when(inside & (F.col("event_type") == "purchase_made"), amount_units(F.col("properties.amount"))))
            aggs.append(from_units(units).alias(name))
        else:
            aggs.append(F.count_if(inside & (F.col("event_type") == prefix)).cast("double").alias(name))
    is_purchase = F.col("event_type") == "purchase_made"
    agg = df.groupBy("account_id", "customer_id").agg(
        *aggs,
        F.max(F.when(is_purchase, F.col("timestamp"))).alias("last_purchase_ms"),
        F.count_if(is_purchase).alias("total_purchases"),
        F.count_if(is_purchase & (F.col("properties.campaign_id") != "")).alias("purchases_with_campaign_id"),
        F.coalesce(from_units(F.sum(_purchase_amount())), F.lit(0.0)).alias("total_spend"),
    )
    days = F.floor((F.lit(as_of_ms) - F.col("last_purchase_ms")) / F.lit(DAY_MS))
    return agg.withColumn(
        "days_since_last_purchase",
        F.when(F.col("last_purchase_ms").isNull(), F.lit(float(NEVER_PURCHASED))).otherwise(
            F.least(days, F.lit(MAX_RECENCY_DAYS)).cast("double")
        ),
    )
