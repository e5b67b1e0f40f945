-- Reference result of latest_counters at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH cur AS (
  SELECT * FROM customer_counters
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, metric_name ORDER BY computed_at DESC, metric_value DESC) = 1
)
SELECT account_id, customer_id, metric_name, metric_value, computed_at FROM cur
