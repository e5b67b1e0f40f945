-- Reference result of churn_risk at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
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
    max(metric_value) FILTER (WHERE metric_name = 'discount_sensitivity') AS discount_sensitivity,
    max(metric_value) FILTER (WHERE metric_name = 'preferred_send_hour') AS preferred_send_hour,
    max(metric_value) FILTER (WHERE metric_name = 'purchases_with_campaign_id') AS purchases_with_campaign_id,
    max(metric_value) FILTER (WHERE metric_name = 'total_purchases') AS total_purchases
  FROM cur GROUP BY account_id, customer_id
), feat AS (
  SELECT account_id, customer_id,
    CAST(round(CAST(coalesce(email_opened_7d, 0) / greatest(1, coalesce(email_opened_7d, 0) + coalesce(link_clicked_7d, 0)) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS email_open_rate_7d,
    CAST(round(CAST(coalesce(email_opened_30d, 0) / greatest(1, coalesce(email_opened_30d, 0) + coalesce(link_clicked_30d, 0)) AS DECIMAL(38, 12)), 4) AS DOUBLE) AS email_open_rate_30d,
    CAST(trunc(coalesce(purchase_made_30d, 0)) AS INTEGER) AS purchase_count_30d,
    CAST(trunc(coalesce(days_since_last_purchase, 999)) AS INTEGER) AS days_since_last_purchase,
    CASE WHEN coalesce(purchase_made_30d, 0) <> 0 THEN CAST(round(CAST(coalesce(purchase_amount_30d, 0) / purchase_made_30d AS DECIMAL(38, 12)), 2) AS DOUBLE) ELSE 0.0 END AS avg_order_value,
    coalesce(cart_abandoned_30d, 0.0) AS cart_abandon_rate_30d,
    CASE WHEN preferred_send_hour IS NULL THEN 12 ELSE CAST(trunc(least(greatest(preferred_send_hour, 0), 23)) AS INTEGER) END AS preferred_send_hour,
    (coalesce(email_opened_7d, 0) > 0 OR coalesce(page_viewed_7d, 0) > 0) AS recently_active,
    coalesce(purchase_made_30d, 0) AS p30,
    CASE WHEN coalesce(total_purchases, 0) > 0 THEN CAST(round(CAST(least(1.0, coalesce(purchases_with_campaign_id, 0) / total_purchases) AS DECIMAL(38, 12)), 4) AS DOUBLE) ELSE 0.0 END AS discount_sensitivity
  FROM wide
), scored AS (
  SELECT *,
    CASE WHEN days_since_last_purchase = 999 THEN CASE WHEN recently_active THEN 'new' ELSE 'churned' END
         WHEN days_since_last_purchase <= 30 OR p30 > 0 THEN 'active'
         WHEN days_since_last_purchase <= 90 THEN CASE WHEN recently_active THEN 'at_risk' ELSE 'lapsed' END
         WHEN days_since_last_purchase <= 180 THEN 'lapsed'
         ELSE 'churned' END AS lifecycle_state,
    CASE WHEN purchase_count_30d * avg_order_value > 2000 THEN 'vip'
         WHEN purchase_count_30d * avg_order_value > 500 THEN 'high'
         WHEN purchase_count_30d * avg_order_value >= 50 THEN 'medium'
         ELSE 'low' END AS clv_tier
  FROM feat
), features AS (
  SELECT account_id, customer_id, email_open_rate_7d, email_open_rate_30d, purchase_count_30d, days_since_last_purchase,
    avg_order_value, cart_abandon_rate_30d, preferred_send_hour, lifecycle_state, clv_tier,
    least(10, (CASE WHEN days_since_last_purchase > 90 THEN 4 ELSE 0 END)
            + (CASE WHEN days_since_last_purchase > 180 THEN 3 ELSE 0 END)
            + (CASE WHEN email_open_rate_7d < 0.1 THEN 2 ELSE 0 END)
            + (CASE WHEN purchase_count_30d = 0 AND clv_tier IN ('high', 'vip') THEN 1 ELSE 0 END)) / 10.0 AS churn_risk_score,
    discount_sensitivity,
    TIMESTAMPTZ '2026-12-01 00:00:00+00' AS updated_at
  FROM scored
)
SELECT account_id, customer_id, churn_risk_score FROM features
