-- Reference result of customer_segments at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH curseg AS (
  SELECT * FROM segment_membership
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at DESC, in_segment DESC) = 1
)
SELECT account_id, customer_id, segment_name, in_segment, evaluated_at FROM curseg WHERE in_segment = 1
