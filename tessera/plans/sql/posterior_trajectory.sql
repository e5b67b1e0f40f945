-- Reference result of posterior_trajectory at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH rw AS (
  SELECT DISTINCT * FROM reward_log WHERE arm_chosen IN (SELECT arm FROM bandit_policy)
), daily AS (
  SELECT arm_chosen AS arm, CAST(timezone('UTC', created_at) AS DATE) AS day,
    coalesce(sum(reward) FILTER (WHERE reward > 0), 0) AS da,
    coalesce(sum(-reward) FILTER (WHERE reward < 0), 0) + count(*) FILTER (WHERE reward = 0) AS db
  FROM rw GROUP BY ALL
), days AS (
  SELECT CAST(unnest(range(min(day), max(day) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM daily
), grid AS (
  SELECT d.day, p.arm, p.alpha, p.beta FROM days d CROSS JOIN bandit_policy p
), acc AS (
  SELECT g.day, g.arm,
    g.alpha + sum(coalesce(x.da, 0)) OVER (PARTITION BY g.arm ORDER BY g.day) AS alpha,
    g.beta + sum(coalesce(x.db, 0)) OVER (PARTITION BY g.arm ORDER BY g.day) AS beta
  FROM grid g LEFT JOIN daily x ON x.arm = g.arm AND x.day = g.day
)
SELECT day, arm, alpha, beta, alpha / (alpha + beta) AS expected_value FROM acc
