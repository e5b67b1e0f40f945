-- Reference result of recent_webhooks (DuckDB SQL).
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), objects AS (
  SELECT * FROM w WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT CAST(row_position AS BIGINT) AS row_position, received_at, topic,
  CASE WHEN topic = 'checkouts/create' THEN coalesce(NULLIF(json_extract_string(body, '$.token'), ''), json_extract_string(body, '$.id'))
       ELSE json_extract_string(body, '$.id') END AS reference,
  json_extract_string(body, '$.total_price') AS total_price,
  CAST(CASE WHEN json_type(body, '$.line_items') = 'ARRAY' THEN json_array_length(body, '$.line_items') ELSE 0 END AS INTEGER) AS item_count,
  CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0
        THEN CAST(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT) AS VARCHAR)
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN json_extract_string(body, '$.contact_email')
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN json_extract_string(body, '$.email')
      ELSE 'order_' || coalesce(json_extract_string(body, '$.id'), '') END AS customer_id
FROM objects ORDER BY received_at DESC, row_position DESC LIMIT 20
