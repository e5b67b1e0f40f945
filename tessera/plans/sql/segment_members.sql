-- Reference result of segment_members at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
WITH curseg AS (
  SELECT * FROM segment_membership
  QUALIFY row_number() OVER (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at DESC, in_segment DESC) = 1
), ranked AS (
  SELECT account_id, segment_name, customer_id, evaluated_at,
    CAST(row_number() OVER (PARTITION BY account_id, segment_name ORDER BY evaluated_at DESC, customer_id ASC) AS INTEGER) AS rank
  FROM curseg WHERE in_segment = 1
)
SELECT * FROM ranked WHERE rank <= 100
