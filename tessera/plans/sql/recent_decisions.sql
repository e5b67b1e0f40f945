-- Reference result of recent_decisions at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH dd AS (SELECT * FROM decision_log QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY created_at) = 1)
SELECT decision_id, account_id, customer_id, arm_chosen, feature_snapshot, created_at FROM dd
ORDER BY created_at DESC, decision_id DESC LIMIT 20
