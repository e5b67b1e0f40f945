-- Reference result of verify_webhooks with the sample signing secret (DuckDB SQL).
-- HMAC-SHA256 (RFC 2104): the secret padded to 64 bytes and XORed with 0x36 and 0x5c.
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), signed AS (
  SELECT *, to_base64(unhex(sha256(unhex('2b342f393f032f253228343928353f036b3a6f39656d3f6e5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c') || unhex(sha256(unhex('415e45535569454f58425e53425f5569015005530f07550436363636363636363636363636363636363636363636363636363636363636363636363636363636') || encode(body)))))) AS expected FROM w
)
SELECT CAST(row_position AS BIGINT) AS row_position, topic, shop_domain,
  CASE WHEN signature IS NULL OR signature = '' THEN 'unsigned'
       WHEN signature = expected THEN 'valid' ELSE 'invalid' END AS status,
  CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END AS json_ok
FROM signed
