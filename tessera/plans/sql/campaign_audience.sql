-- Reference result of campaign_audience at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH lf AS (
  SELECT
    CASE WHEN regexp_full_match(redis_key, '[^:]*:[^:]*:.*') THEN regexp_extract(redis_key, '^[^:]*:([^:]*):(.*)$', 1) END AS account_id,
    CASE WHEN regexp_full_match(redis_key, '[^:]*:[^:]*:.*') THEN regexp_extract(redis_key, '^[^:]*:([^:]*):(.*)$', 2) END AS customer_id,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'email_open_rate_7d')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'email_open_rate_7d')[1].value AS DOUBLE) END, 0.0) AS email_open_rate_7d,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'email_open_rate_30d')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'email_open_rate_30d')[1].value AS DOUBLE) END, 0.0) AS email_open_rate_30d,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'purchase_count_30d')[1].value, '^[+-]?[0-9]+$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'purchase_count_30d')[1].value AS INTEGER) END, 0) AS purchase_count_30d,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'days_since_last_purchase')[1].value, '^[+-]?[0-9]+$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'days_since_last_purchase')[1].value AS INTEGER) END, 999) AS days_since_last_purchase,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'avg_order_value')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'avg_order_value')[1].value AS DOUBLE) END, 0.0) AS avg_order_value,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'cart_abandon_rate_30d')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'cart_abandon_rate_30d')[1].value AS DOUBLE) END, 0.0) AS cart_abandon_rate_30d,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'preferred_send_hour')[1].value, '^[+-]?[0-9]+$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'preferred_send_hour')[1].value AS INTEGER) END, 12) AS preferred_send_hour,
    coalesce(list_filter(fields, lambda f: f.name = 'lifecycle_state')[1].value, 'new') AS lifecycle_state,
    coalesce(list_filter(fields, lambda f: f.name = 'clv_tier')[1].value, 'low') AS clv_tier,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'churn_risk_score')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'churn_risk_score')[1].value AS DOUBLE) END, 0.0) AS churn_risk_score,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'discount_sensitivity')[1].value, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'discount_sensitivity')[1].value AS DOUBLE) END, 0.0) AS discount_sensitivity,
    coalesce(CASE WHEN regexp_full_match(list_filter(fields, lambda f: f.name = 'updated_at')[1].value, '^[+-]?[0-9]+$') THEN TRY_CAST(list_filter(fields, lambda f: f.name = 'updated_at')[1].value AS BIGINT) END, 0) AS updated_at
  FROM feature_store WHERE expires_at > TIMESTAMPTZ '2026-12-01 00:00:00+00'
), curseg AS (
  SELECT * FROM segment_membership
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at DESC, in_segment DESC) = 1
),
targets AS (
  SELECT campaign_id, account_id, unnest(CASE
      WHEN target_segments IS NOT NULL AND len(target_segments) > 0 THEN list_distinct(target_segments)
      WHEN objective = 'win_back' THEN ['at_risk', 'vip_lapsed']
      WHEN objective = 'retention' THEN ['at_risk']
      WHEN objective = 'cart_recovery' THEN ['cart_abandoners']
      ELSE []::VARCHAR[] END) AS segment_name
  FROM campaigns
), members AS (
  SELECT DISTINCT t.campaign_id, c.account_id, c.customer_id
  FROM targets t JOIN curseg c ON c.account_id = t.account_id AND c.segment_name = t.segment_name AND c.in_segment = 1
), supp AS (
  SELECT DISTINCT account_id, customer_id FROM lf WHERE lifecycle_state = 'churned'
), lastc AS (
  SELECT account_id, customer_id, max(created_at) AS last_at FROM decision_log WHERE created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY ALL
), rp AS (
  SELECT account_id, customer_id FROM curseg WHERE segment_name = 'recent_purchasers' AND in_segment = 1
), audience AS (
  SELECT m.campaign_id, m.account_id, m.customer_id,
    CASE WHEN s.customer_id IS NOT NULL THEN 'suppressed'
         WHEN c.exclusion_days IS NOT NULL AND l.last_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - c.exclusion_days * INTERVAL 1 DAY THEN 'recently_contacted'
         WHEN coalesce(c.exclude_recent_purchasers, false) AND r.customer_id IS NOT NULL THEN 'recent_purchaser' END AS reason
  FROM members m JOIN campaigns c USING (campaign_id)
  LEFT JOIN supp s ON s.account_id = m.account_id AND s.customer_id = m.customer_id
  LEFT JOIN lastc l ON l.account_id = m.account_id AND l.customer_id = m.customer_id
  LEFT JOIN rp r ON r.account_id = m.account_id AND r.customer_id = m.customer_id
), newest AS (
  SELECT campaign_id, account_id, customer_id, decision_id, arm_chosen AS arm FROM decision_log WHERE campaign_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY campaign_id, account_id, customer_id ORDER BY created_at DESC, decision_id DESC) = 1
), vip AS (
  SELECT DISTINCT account_id, customer_id FROM lf WHERE clv_tier = 'vip'
), actions AS (
  SELECT a.campaign_id, a.account_id, a.customer_id, n.decision_id, n.arm
  FROM audience a
  JOIN newest n ON n.campaign_id = a.campaign_id AND n.account_id = a.account_id AND n.customer_id = a.customer_id
  JOIN campaigns c ON c.campaign_id = a.campaign_id
  LEFT JOIN vip v ON v.account_id = a.account_id AND v.customer_id = a.customer_id
  WHERE a.reason IS NULL AND n.arm <> 'no_send'
    AND NOT (coalesce(c.exclude_vip, false) AND v.customer_id IS NOT NULL AND n.arm IN ('email_10pct_discount', 'email_free_shipping'))
)
SELECT campaign_id, account_id, customer_id, reason FROM audience
