-- Reference result of recent_contacts at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH p AS (SELECT DISTINCT account_id, customer_id FROM customer_counters),
c AS (
  SELECT account_id, customer_id, created_at, arm_chosen FROM decision_log
  WHERE created_at >= TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 7 DAY AND created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id ORDER BY created_at DESC, decision_id DESC) = 1
)
SELECT p.account_id, p.customer_id, c.created_at IS NOT NULL AS contacted, c.created_at AS last_contact_at, c.arm_chosen AS last_arm
FROM p LEFT JOIN c USING (account_id, customer_id)
