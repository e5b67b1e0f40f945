-- Reference result of segment_counts_from_events at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH e AS (
  SELECT *, 1796083200000 - "timestamp" AS age FROM customer_events
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed')
    AND "timestamp" <= 1796083200000
), p AS (
  SELECT account_id, customer_id,
    count(*) FILTER (WHERE event_type = 'email_opened' AND age <= 604800000) AS email_opened_7d,
    count(*) FILTER (WHERE event_type = 'link_clicked' AND age <= 604800000) AS link_clicked_7d,
    count(*) FILTER (WHERE event_type = 'page_viewed' AND age <= 604800000) AS page_viewed_7d,
    count(*) FILTER (WHERE event_type = 'purchase_made' AND age <= 604800000) AS purchase_made_7d,
    count(*) FILTER (WHERE event_type = 'purchase_made' AND age <= 2592000000) AS purchase_made_30d,
    count(*) FILTER (WHERE event_type = 'cart_abandoned' AND age <= 259200000) AS cart_abandoned_3d,
    sum(CAST(properties.amount AS DECIMAL(28, 5))) FILTER (WHERE event_type = 'purchase_made') AS total_spend,
    max("timestamp") FILTER (WHERE event_type = 'purchase_made') AS last_purchase,
    count(*) FILTER (WHERE event_type = 'purchase_made') AS total_purchases,
    count(*) FILTER (WHERE event_type = 'purchase_made' AND properties.campaign_id <> '') AS with_campaign
  FROM e GROUP BY account_id, customer_id
), w AS (
  SELECT *,
    CASE WHEN last_purchase IS NULL THEN 999 ELSE least(floor((1796083200000 - last_purchase) / 86400000), 998) END AS days_since_last_purchase,
    CASE WHEN total_purchases > 0 THEN CAST(round(CAST(least(1.0, with_campaign / total_purchases) AS DECIMAL(38, 12)), 4) AS DOUBLE) ELSE 0.0 END AS discount_sensitivity
  FROM p
), v AS (
  SELECT 'high_engagers' AS segment_name, count(*) FILTER (WHERE email_opened_7d >= 3 OR link_clicked_7d >= 2) AS members FROM w
  UNION ALL SELECT 'recent_purchasers', count(*) FILTER (WHERE purchase_made_7d >= 1) FROM w
  UNION ALL SELECT 'at_risk', count(*) FILTER (WHERE days_since_last_purchase > 30 AND NOT purchase_made_30d >= 1) FROM w
  UNION ALL SELECT 'active_browsers', count(*) FILTER (WHERE page_viewed_7d >= 5) FROM w
  UNION ALL SELECT 'cart_abandoners', count(*) FILTER (WHERE cart_abandoned_3d >= 1) FROM w
  UNION ALL SELECT 'discount_sensitive', count(*) FILTER (WHERE discount_sensitivity >= 0.6) FROM w
  UNION ALL SELECT 'vip_lapsed', count(*) FILTER (WHERE total_spend > 2000 AND days_since_last_purchase > 60) FROM w
)
SELECT segment_name, CAST(members AS BIGINT) AS members FROM v ORDER BY members DESC, segment_name
