-- Reference result of customer_activity at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH cur AS (
  SELECT * FROM customer_counters
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, metric_name ORDER BY computed_at DESC, metric_value DESC) = 1
), ranked AS (
  SELECT account_id, customer_id, metric_name, metric_value, computed_at,
    CAST(row_number() OVER (PARTITION BY account_id, customer_id ORDER BY computed_at DESC, metric_name ASC) AS INTEGER) AS rank,
    count(*) OVER (PARTITION BY account_id, customer_id) AS total
  FROM cur
)
SELECT * FROM ranked WHERE rank <= 20
