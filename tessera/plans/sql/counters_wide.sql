-- Reference result of counters_wide at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH cur AS (
  SELECT * FROM customer_counters
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, metric_name ORDER BY computed_at DESC, metric_value DESC) = 1
), wide AS (
  SELECT account_id, customer_id,
    max(metric_value) FILTER (WHERE metric_name = 'email_opened_7d') AS email_opened_7d,
    max(metric_value) FILTER (WHERE metric_name = 'email_opened_30d') AS email_opened_30d,
    max(metric_value) FILTER (WHERE metric_name = 'link_clicked_7d') AS link_clicked_7d,
    max(metric_value) FILTER (WHERE metric_name = 'link_clicked_30d') AS link_clicked_30d,
    max(metric_value) FILTER (WHERE metric_name = 'page_viewed_7d') AS page_viewed_7d,
    max(metric_value) FILTER (WHERE metric_name = 'purchase_made_7d') AS purchase_made_7d,
    max(metric_value) FILTER (WHERE metric_name = 'purchase_made_30d') AS purchase_made_30d,
    max(metric_value) FILTER (WHERE metric_name = 'purchase_amount_30d') AS purchase_amount_30d,
    max(metric_value) FILTER (WHERE metric_name = 'cart_abandoned_3d') AS cart_abandoned_3d,
    max(metric_value) FILTER (WHERE metric_name = 'cart_abandoned_30d') AS cart_abandoned_30d,
    max(metric_value) FILTER (WHERE metric_name = 'clv_tier') AS clv_tier,
    max(metric_value) FILTER (WHERE metric_name = 'days_since_last_purchase') AS days_since_last_purchase,
    max(metric_value) FILTER (WHERE metric_name = 'discount_sensitivity') AS discount_sensitivity
  FROM cur GROUP BY account_id, customer_id
)
SELECT * FROM wide
