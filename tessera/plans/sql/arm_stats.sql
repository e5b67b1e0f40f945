-- Reference result of arm_stats at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH rw AS (
  SELECT DISTINCT * FROM reward_log WHERE arm_chosen IN (SELECT arm FROM bandit_policy)
), inc AS (
  SELECT arm_chosen AS arm,
    coalesce(sum(reward) FILTER (WHERE reward > 0), 0) AS da,
    coalesce(sum(-reward) FILTER (WHERE reward < 0), 0) + count(*) FILTER (WHERE reward = 0) AS db
  FROM rw GROUP BY arm_chosen
), post AS (
  SELECT p.arm, p.arm_order, p.weights, p.alpha + coalesce(i.da, 0) AS alpha, p.beta + coalesce(i.db, 0) AS beta
  FROM bandit_policy p LEFT JOIN inc i USING (arm)
)
SELECT arm, arm_order, weights, alpha, beta, alpha / (alpha + beta) AS expected_value, alpha / sum(alpha) OVER () AS alpha_share FROM post
