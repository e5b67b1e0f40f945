-- Reference result of segment_changes (DuckDB SQL).
WITH versions AS (
  SELECT account_id, customer_id, segment_name, evaluated_at, max(in_segment) = 1 AS member
  FROM segment_membership GROUP BY ALL
), steps AS (
  SELECT *, row_number() OVER w AS step FROM versions
  WINDOW w AS (PARTITION BY account_id, customer_id, segment_name ORDER BY evaluated_at)
)
SELECT s.account_id, s.customer_id, s.segment_name, s.evaluated_at AS changed_at,
       CASE WHEN s.member THEN 'entered' ELSE 'left' END AS change, p.evaluated_at AS previous_at
FROM steps s LEFT JOIN steps p
  ON p.account_id = s.account_id AND p.customer_id = s.customer_id AND p.segment_name = s.segment_name AND p.step = s.step - 1
WHERE s.member <> coalesce(p.member, false)
