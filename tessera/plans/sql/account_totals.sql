-- Reference result of account_totals at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH a AS (
  SELECT account_id, count(*) AS events_per_hour, count(*) FILTER (WHERE event_type = 'email_opened') AS sends_today,
         count(DISTINCT customer_id) AS active_customers_7d,
         coalesce(sum(properties.amount) FILTER (WHERE event_type = 'purchase_made'), 0) AS revenue_7d
  FROM customer_events WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') GROUP BY account_id
)
SELECT account_id, metric_name, CAST(metric_value AS DOUBLE) AS metric_value, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS computed_at
FROM a UNPIVOT (metric_value FOR metric_name IN (events_per_hour, sends_today, active_customers_7d, revenue_7d))
