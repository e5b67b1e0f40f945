-- Reference result of decision_revenue at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH dd AS (
  SELECT DISTINCT decision_id, account_id, customer_id, arm_chosen, created_at FROM decision_log
  WHERE created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
), buys AS (
  SELECT account_id, customer_id, "timestamp", properties.amount AS amount FROM customer_events
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL
    AND event_type = 'purchase_made' AND properties.amount IS NOT NULL
)
SELECT d.decision_id, d.account_id, d.customer_id, d.arm_chosen, coalesce(sum(b.amount), 0.0) AS revenue
FROM dd d LEFT JOIN buys b ON b.account_id = d.account_id AND b.customer_id = d.customer_id
  AND b."timestamp" > epoch_ms(d.created_at) AND b."timestamp" <= least(epoch_ms(d.created_at) + 259200000, 1796083200000)
GROUP BY d.decision_id, d.account_id, d.customer_id, d.arm_chosen
