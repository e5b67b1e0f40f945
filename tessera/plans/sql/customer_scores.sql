-- Reference result of customer_scores at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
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
)
SELECT account_id, customer_id, clv_tier, churn_risk_score, discount_sensitivity FROM lf
