"""Trailing-window counters, account metrics and purchase history on hand-made events."""

from __future__ import annotations

from rows import AS_OF, DAY, HOUR, event, events_df

from tessera.operators import accounts, counters


def metrics(df) -> dict:
    return {(r["customer_id"], r["metric_name"]): r["metric_value"] for r in df.collect()}


def test_fresh_open_without_properties_gives_ten_rows(spark):
    df = counters.fan_out_increments(events_df(spark, [event(props=False)]), AS_OF)
    names = sorted(r["metric_name"] for r in df.collect())
    assert len(names) == 10
    assert "email_opened_1h" in names and "total_events_30d" in names


def test_click_with_campaign_and_category_gives_twenty_rows(spark):
    row = event("link_clicked", campaign="camp_1", category="shoes")
    assert counters.fan_out_increments(events_df(spark, [row]), AS_OF).count() == 20


def test_purchase_amount_in_every_window(spark):
    df = counters.customer_counters(events_df(spark, [event("purchase_made", amount=123.45)]), AS_OF)
    m = metrics(df)
    for w in ("1h", "24h", "3d", "7d", "30d"):
        assert m[("cust_001", f"purchase_amount_{w}")] == 123.45


def test_window_edges_ages_and_future_events(spark):
    rows = [
        event("page_viewed", age_ms=HOUR, event_id="at_1h"),
        event("page_viewed", age_ms=HOUR + 1, event_id="past_1h", customer="c2"),
        event("page_viewed", age_ms=10 * DAY, customer="c3"),
        event("page_viewed", age_ms=60 * DAY, customer="c4"),
        event("page_viewed", age_ms=30 * DAY, customer="c5"),
        event("page_viewed", age_ms=30 * DAY + 1, customer="c6"),
        event("page_viewed", age_ms=-1, customer="c7"),
    ]
    m = metrics(counters.customer_counters(events_df(spark, rows), AS_OF))
    assert m[("cust_001", "page_viewed_1h")] == 1.0
    assert ("c2", "page_viewed_1h") not in m and m[("c2", "page_viewed_24h")] == 1.0
    assert ("c3", "page_viewed_7d") not in m and m[("c3", "page_viewed_30d")] == 1.0
    assert not any(k[0] in ("c4", "c6", "c7") for k in m)
    assert m[("c5", "page_viewed_30d")] == 1.0


def test_empty_campaign_and_zero_amount(spark):
    rows = [event("purchase_made", campaign="", category="", amount=0.0)]
    m = metrics(counters.customer_counters(events_df(spark, rows), AS_OF))
    assert not any("_campaign_" in k[1] or "_category_" in k[1] for k in m)
    assert m[("cust_001", "purchase_amount_30d")] == 0.0


def test_same_customer_in_two_accounts_is_two_profiles(spark):
    rows = [event(account="a1"), event(account="a2")]
    df = counters.customer_counters(events_df(spark, rows), AS_OF).filter("metric_name = 'email_opened_1h'")
    assert sorted((r["account_id"], r["metric_value"]) for r in df.collect()) == [("a1", 1.0), ("a2", 1.0)]


def test_windows_nest_and_totals_add_up(spark, sf001):
    from tessera.sources.tables import events

    df = counters.customer_counters(events(spark, sf001), AS_OF)
    m = {}
    for r in df.collect():
        m[(r["account_id"], r["customer_id"], r["metric_name"])] = r["metric_value"]
    order = ["1h", "24h", "3d", "7d", "30d"]
    for (a, c, name), v in m.items():
        if name.startswith("total_events_") or name.startswith("purchase_amount_"):
            continue
        prefix, w = name.rsplit("_", 1)
        for later in order[order.index(w) + 1:]:
            assert m.get((a, c, f"{prefix}_{later}"), 0) >= v
    types = ("page_viewed", "email_opened", "link_clicked", "cart_abandoned", "purchase_made", "unsubscribed")
    for (a, c, name), v in m.items():
        if name.startswith("total_events_"):
            w = name.rsplit("_", 1)[1]
            assert v == sum(m.get((a, c, f"{t}_{w}"), 0) for t in types)


def test_account_totals_examples(spark):
    rows = [
        event(customer="c1", event_id="1"), event(customer="c2", event_id="2"),
        event(customer="c3", event_id="3"), event(customer="c1", event_id="4"),
        event("purchase_made", customer="c1", amount=50.0, account="m2"),
        event("purchase_made", customer="c2", amount=25.50, account="m2"),
    ]
    m = {(r["account_id"], r["metric_name"]): r["metric_value"] for r in accounts.account_totals(events_df(spark, rows), AS_OF).collect()}
    assert m[("merchant_001", "active_customers_7d")] == 3
    assert m[("m2", "revenue_7d")] == 75.5
    assert m[("merchant_001", "revenue_7d")] == 0.0


def test_purchase_history_and_send_hour(spark):
    rows = [
        event("purchase_made", age_ms=31 * DAY + 5, amount=10.0, campaign="c"),
        event("purchase_made", age_ms=40 * DAY, amount=10.0),
        event("email_opened", age_ms=2 * HOUR, customer="c2"),
        event("email_opened", age_ms=3 * HOUR, customer="c2"),
        event("email_opened", age_ms=27 * HOUR, customer="c2"),
        event("page_viewed", customer="c3"),
    ]
    h = {r["customer_id"]: r for r in counters.profile_history(events_df(spark, rows), AS_OF).collect()}
    assert h["cust_001"]["days_since_last_purchase"] == 31
    assert h["cust_001"]["total_purchases"] == 2 and h["cust_001"]["purchases_with_campaign_id"] == 1
    assert h["c2"]["days_since_last_purchase"] == 999
    # 2 h and 3 h before midnight are hours 22 and 21; 27 h before is hour 21 too.
    assert h["c2"]["preferred_send_hour"] == 21
    assert h["c3"]["preferred_send_hour"] == 12


def test_approx_active_customers_within_five_percent(spark, sf001):
    from tessera.sources.tables import events

    ev = events(spark, sf001)
    approx = {r["account_id"]: r["active_customers_7d"] for r in accounts.approx_active_customers(ev, AS_OF).collect()}
    exact = {
        r["account_id"]: r["metric_value"]
        for r in accounts.account_period_metrics(ev, AS_OF).filter("metric_name = 'active_customers_7d'").collect()
        if r["metric_value"] > 0
    }
    assert approx.keys() == exact.keys()
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_future_events_enter_every_window_only_on_request(spark):
    rows = [event("page_viewed", age_ms=-5 * HOUR)]
    assert counters.customer_counters(events_df(spark, rows), AS_OF).count() == 0
    df = counters.windowed_events(events_df(spark, rows), AS_OF, include_future=True)
    assert df.count() == 1 and df.first()["age_ms"] < 0


def test_results_do_not_depend_on_partitioning(spark, sf001):
    from tessera.sources.tables import events

    ev = events(spark, sf001)
    a = sorted(map(tuple, counters.customer_counters(ev, AS_OF).collect()))
    b = sorted(map(tuple, counters.customer_counters(ev.repartition(13, "event_type"), AS_OF).collect()))
    assert a == b
