-- Reference result of webhook_stats at the sample evaluation time 2026-12-01 00:00:00 UTC (DuckDB SQL).
-- Signatures use the sample signing secret (HMAC-SHA256 as in verify_webhooks.sql).
WITH parsed AS (
  SELECT topic, shop_domain, received_at, body FROM webhooks
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), checkouts AS (
  SELECT shop_domain AS account_id, json_extract_string(body, '$.token') AS checkout_token, received_at,
    CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0
        THEN CAST(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT) AS VARCHAR)
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN json_extract_string(body, '$.contact_email')
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN json_extract_string(body, '$.email')
      ELSE 'order_' || coalesce(json_extract_string(body, '$.id'), '') END AS customer_id,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.total_price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
      THEN TRY_CAST(json_extract_string(body, '$.total_price') AS DOUBLE) END AS amount
  FROM parsed WHERE topic = 'checkouts/create' AND coalesce(json_extract_string(body, '$.token'), '') <> ''
), first_seen AS (
  SELECT account_id, checkout_token, arg_min(customer_id, (received_at, customer_id, amount)) AS customer_id,
    min(received_at) AS checkout_at, arg_min(amount, (received_at, customer_id, amount)) AS amount
  FROM checkouts GROUP BY account_id, checkout_token
), orders AS (
  SELECT shop_domain AS account_id, json_extract_string(body, '$.checkout_token') AS checkout_token, received_at AS order_at
  FROM parsed WHERE topic = 'orders/create' AND json_extract_string(body, '$.checkout_token') IS NOT NULL
), open_checkouts AS (
  SELECT f.* FROM first_seen f
  WHERE NOT EXISTS (
    SELECT 1 FROM orders o WHERE o.account_id = f.account_id AND o.checkout_token = f.checkout_token
      AND o.order_at >= f.checkout_at AND o.order_at <= f.checkout_at + INTERVAL 1 HOUR)
), abandoned AS (
  SELECT account_id, checkout_token, customer_id, checkout_at, amount,
    CASE WHEN TIMESTAMPTZ '2026-12-01 00:00:00+00' < checkout_at + INTERVAL 1 HOUR THEN 'pending' ELSE 'abandoned' END AS status
  FROM open_checkouts
), signed AS (
  SELECT *, to_base64(unhex(sha256(unhex('2b342f393f032f253228343928353f036b3a6f39656d3f6e5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c') || unhex(sha256(unhex('415e45535569454f58425e53425f5569015005530f07550436363636363636363636363636363636363636363636363636363636363636363636363636363636') || encode(body)))))) AS expected FROM webhooks
), accepted AS (
  SELECT * FROM signed
  WHERE json_valid(body) AND (signature IS NULL OR signature = '' OR signature = expected)
)
SELECT topic, count(*) AS webhook_count, max(received_at) AS last_received_at,
  (SELECT count(*) FROM abandoned WHERE status = 'pending') AS pending_checkouts
FROM accepted GROUP BY topic
