-- Reference result of campaign_counters at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH ev AS (
  SELECT account_id, customer_id, event_type,
         NULLIF(properties.campaign_id, '') AS campaign_id,
         NULLIF(properties.product_category, '') AS category,
         CASE WHEN event_type = 'purchase_made' THEN properties.amount END AS amount,
         1796083200000 - "timestamp" AS age
  FROM customer_events
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') AND "timestamp" <= 1796083200000 AND "timestamp" >= 1796083200000 - 2592000000
), w(win, ms) AS (VALUES ('1h', 3600000), ('24h', 86400000), ('3d', 259200000), ('7d', 604800000), ('30d', 2592000000))
SELECT account_id, customer_id, event_type, campaign_id, win AS "window", count(*) AS event_count
FROM ev JOIN w ON age <= ms WHERE campaign_id IS NOT NULL GROUP BY account_id, customer_id, event_type, campaign_id, win
