-- Reference result of preferred_send_hour at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH e AS (
  SELECT account_id, customer_id, event_type, CAST(((("timestamp" // 3600000) % 24) + 24) % 24 AS INTEGER) AS hr
  FROM customer_events WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') AND "timestamp" <= 1796083200000
), opens AS (
  SELECT account_id, customer_id, hr, count(*) AS n FROM e WHERE event_type = 'email_opened' GROUP BY ALL
), best AS (
  SELECT account_id, customer_id, hr FROM opens
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id ORDER BY n DESC, hr ASC) = 1
)
SELECT p.account_id, p.customer_id, coalesce(b.hr, 12) AS preferred_send_hour
FROM (SELECT DISTINCT account_id, customer_id FROM e) p
LEFT JOIN best b USING (account_id, customer_id)
