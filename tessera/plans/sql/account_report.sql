-- Reference result of account_report at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
SELECT account_id, metric_name, metric_value, computed_at FROM account_metrics
QUALIFY row_number() OVER (PARTITION BY account_id, metric_name ORDER BY computed_at DESC, metric_value DESC) = 1
ORDER BY account_id, metric_name
