-- Reference result of incremental_segments at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH changed AS (SELECT DISTINCT account_id, customer_id FROM customer_counters WHERE computed_at > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 10 MINUTE), cur AS (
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
), verdicts AS (
  SELECT account_id, customer_id, 'high_engagers' AS segment_name, CAST(coalesce(email_opened_7d >= 3, false) OR coalesce(link_clicked_7d >= 2, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'recent_purchasers' AS segment_name, CAST(coalesce(purchase_made_7d >= 1, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'at_risk' AS segment_name, CAST(coalesce(days_since_last_purchase > 30, false) AND NOT coalesce(purchase_made_30d >= 1, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'active_browsers' AS segment_name, CAST(coalesce(page_viewed_7d >= 5, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'cart_abandoners' AS segment_name, CAST(coalesce(cart_abandoned_3d >= 1, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'vip_lapsed' AS segment_name, CAST(coalesce(clv_tier = 4 AND days_since_last_purchase > 60, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
  UNION ALL
  SELECT account_id, customer_id, 'discount_sensitive' AS segment_name, CAST(coalesce(discount_sensitivity >= 0.6, false) AS INTEGER) AS in_segment, TIMESTAMPTZ '2026-12-01 00:00:00+00' AS evaluated_at FROM wide
)
SELECT * FROM (
  SELECT v.* FROM verdicts v JOIN changed c USING (account_id, customer_id)
  UNION ALL
  SELECT s.account_id, s.customer_id, s.segment_name, s.in_segment, s.evaluated_at FROM (
    SELECT * FROM segment_membership
    QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at DESC, in_segment DESC) = 1
  ) s
  WHERE NOT EXISTS (
    SELECT 1 FROM changed c WHERE c.account_id = s.account_id AND c.customer_id = s.customer_id
      AND s.segment_name IN ('high_engagers', 'recent_purchasers', 'at_risk', 'active_browsers', 'cart_abandoners', 'vip_lapsed', 'discount_sensitive')
  )
)
