-- Reference result of account_period_metrics at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH e AS (
  SELECT *, 1796083200000 - "timestamp" AS age FROM customer_events WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed')
), a AS (
  SELECT account_id,
    CAST(count(*) FILTER (WHERE age BETWEEN 0 AND 3600000) AS DOUBLE) AS events_per_hour,
    CAST(count(*) FILTER (WHERE event_type = 'email_opened' AND "timestamp" BETWEEN 1796083200000 AND 1796083200000) AS DOUBLE) AS sends_today,
    CAST(count(DISTINCT customer_id) FILTER (WHERE age BETWEEN 0 AND 604800000) AS DOUBLE) AS active_customers_7d,
    CAST(coalesce(sum(properties.amount) FILTER (WHERE event_type = 'purchase_made' AND age BETWEEN 0 AND 604800000), 0) AS DOUBLE) AS revenue_7d
  FROM e GROUP BY account_id
)
SELECT account_id, metric_name, metric_value, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS computed_at
FROM a UNPIVOT (metric_value FOR metric_name IN (events_per_hour, sends_today, active_customers_7d, revenue_7d))
