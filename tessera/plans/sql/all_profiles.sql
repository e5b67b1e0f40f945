-- Reference result of all_profiles at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
SELECT DISTINCT account_id, customer_id FROM customer_counters
