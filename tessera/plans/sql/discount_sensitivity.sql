-- Reference result of discount_sensitivity at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH h AS (
  SELECT account_id, customer_id,
    max("timestamp") FILTER (WHERE event_type = 'purchase_made') AS last_ms,
    count(*) FILTER (WHERE event_type = 'purchase_made') AS total_purchases,
    count(*) FILTER (WHERE event_type = 'purchase_made' AND properties.campaign_id <> '') AS purchases_with_campaign_id
  FROM customer_events WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') AND "timestamp" <= 1796083200000
  GROUP BY account_id, customer_id
)
SELECT account_id, customer_id,
  CASE WHEN total_purchases > 0 THEN CAST(round(CAST(least(1.0, purchases_with_campaign_id / total_purchases) AS DECIMAL(38, 12)), 4) AS DOUBLE) ELSE 0.0 END AS discount_sensitivity
FROM h
