-- Reference result of decision_history at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH dd AS (SELECT * FROM decision_log QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY created_at) = 1), lr AS (
  SELECT decision_id, reward FROM reward_log WHERE decision_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY created_at DESC, reward DESC) = 1
), ranked AS (
  SELECT account_id, customer_id, decision_id, arm_chosen, created_at,
    CAST(row_number() OVER (PARTITION BY account_id, customer_id ORDER BY created_at DESC, decision_id DESC) AS INTEGER) AS rank
  FROM dd
)
SELECT r.account_id, r.customer_id, r.decision_id, r.arm_chosen, r.created_at, lr.reward, r.rank
FROM ranked r LEFT JOIN lr USING (decision_id) WHERE r.rank <= 20
