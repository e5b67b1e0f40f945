-- Reference result of close_rewards at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH dd AS (
  SELECT DISTINCT decision_id, account_id, customer_id, arm_chosen, created_at FROM decision_log WHERE created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00' AND epoch_ms(created_at) + 259200000 <= 1796083200000 AND decision_id NOT IN (SELECT decision_id FROM reward_log WHERE decision_id IS NOT NULL)
), ev AS (
  SELECT account_id, customer_id, event_type, "timestamp" FROM customer_events
  WHERE customer_id IS NOT NULL AND account_id IS NOT NULL AND "timestamp" IS NOT NULL AND event_type IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') AND event_type IN ('unsubscribed', 'purchase_made', 'email_opened')
), hits AS (
  SELECT d.decision_id,
    bool_or(e.event_type = 'unsubscribed') AS unsub,
    bool_or(e.event_type = 'purchase_made') AS buy,
    bool_or(e.event_type = 'email_opened') AS opened
  FROM dd d JOIN ev e ON e.account_id = d.account_id AND e.customer_id = d.customer_id
   AND e."timestamp" > epoch_ms(d.created_at) AND e."timestamp" <= least(epoch_ms(d.created_at) + 259200000, 1796083200000)
  GROUP BY d.decision_id
)
SELECT d.decision_id, d.account_id, d.customer_id, d.arm_chosen,
  CAST(CASE WHEN h.unsub THEN -0.5 WHEN h.buy THEN 1.0 WHEN h.opened THEN 0.1 ELSE 0.0 END AS DOUBLE) AS reward,
  TIMESTAMPTZ '2026-12-01 00:00:00+00' AS created_at
FROM dd d LEFT JOIN hits h USING (decision_id)
