-- Reference result of pending_decisions at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH dd AS (SELECT * FROM decision_log QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY created_at) = 1)
SELECT decision_id, account_id, customer_id, arm_chosen, created_at FROM dd
WHERE created_at > TIMESTAMPTZ '2026-12-01 00:00:00+00' - INTERVAL 72 HOUR AND created_at <= TIMESTAMPTZ '2026-12-01 00:00:00+00'
  AND decision_id NOT IN (SELECT decision_id FROM reward_log WHERE decision_id IS NOT NULL)
