-- Reference result of resolve_customers (DuckDB SQL).
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), objects AS (
  SELECT * FROM w WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
)
SELECT CAST(row_position AS BIGINT) AS row_position, shop_domain AS account_id, CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0
        THEN CAST(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT) AS VARCHAR)
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN json_extract_string(body, '$.contact_email')
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN json_extract_string(body, '$.email')
      ELSE 'order_' || coalesce(json_extract_string(body, '$.id'), '') END AS customer_id, CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0 THEN 'customer_id'
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN 'contact_email'
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN 'email'
      ELSE 'order_id' END AS source
FROM objects WHERE topic IN ('orders/create', 'checkouts/create')
