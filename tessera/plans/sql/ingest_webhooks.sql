-- Reference result of ingest_webhooks with the sample signing secret (DuckDB SQL).
-- Verified deliveries (HMAC-SHA256 as in verify_webhooks.sql), retries counted once, mapped as webhook_events.sql.
WITH verified AS (
  SELECT DISTINCT topic, shop_domain, body FROM webhooks
  WHERE json_valid(body) AND signature IS NOT NULL AND signature <> ''
    AND signature = to_base64(unhex(sha256(unhex('2b342f393f032f253228343928353f036b3a6f39656d3f6e5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c5c') || unhex(sha256(unhex('415e45535569454f58425e53425f5569015005530f07550436363636363636363636363636363636363636363636363636363636363636363636363636363636') || encode(body))))))
), objects AS (
  SELECT topic, shop_domain, body FROM verified
  WHERE json_type(body) = 'OBJECT'
), orders AS (
  SELECT body, shop_domain AS account_id, CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0
        THEN CAST(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT) AS VARCHAR)
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN json_extract_string(body, '$.contact_email')
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN json_extract_string(body, '$.email')
      ELSE 'order_' || coalesce(json_extract_string(body, '$.id'), '') END AS customer_id,
    TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) AS ts,
    coalesce(CASE WHEN contains(json_extract_string(body, '$.referring_site'), 'utm_campaign=') THEN
      regexp_replace(list_filter(string_split(string_split(json_extract_string(body, '$.referring_site'), '?')[-1], '&'), lambda p: starts_with(p, 'utm_campaign='))[1], '^utm_campaign=', '') END, CASE WHEN contains(json_extract_string(body, '$.landing_site'), 'utm_campaign=') THEN
      regexp_replace(list_filter(string_split(string_split(json_extract_string(body, '$.landing_site'), '?')[-1], '&'), lambda p: starts_with(p, 'utm_campaign='))[1], '^utm_campaign=', '') END) AS campaign_id,
    json_extract_string(body, '$.id') AS order_id,
    CASE WHEN json_type(body, '$.line_items') = 'ARRAY' THEN json_array_length(body, '$.line_items') ELSE 0 END AS n_items
  FROM objects WHERE topic = 'orders/create'
), order_rows AS (
  SELECT order_id || '_' || pos AS event_id, customer_id, account_id, 'purchase_made' AS event_type, ts, campaign_id,
    json_extract_string(body, '$.line_items[' || pos || '].product_id') AS product_id,
    NULLIF(json_extract_string(body, '$.line_items[' || pos || '].product_type'), '') AS product_category,
    CASE WHEN coalesce(CASE WHEN regexp_full_match(json_extract_string(body, '$.line_items[' || pos || '].price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(body, '$.line_items[' || pos || '].price') AS DOUBLE) END, 0) <> 0
      THEN CASE WHEN regexp_full_match(json_extract_string(body, '$.line_items[' || pos || '].price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(body, '$.line_items[' || pos || '].price') AS DOUBLE) END
           * coalesce(TRY_CAST(json_extract_string(body, '$.line_items[' || pos || '].quantity') AS DOUBLE), 1.0) END AS amount
  FROM (SELECT *, unnest(range(CAST(n_items AS BIGINT))) AS pos FROM orders WHERE n_items > 0)
  UNION ALL
  SELECT order_id, customer_id, account_id, 'purchase_made', ts, campaign_id, NULL, NULL,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.total_price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(body, '$.total_price') AS DOUBLE) END
  FROM orders WHERE n_items = 0
), checkout_rows AS (
  SELECT coalesce(NULLIF(json_extract_string(body, '$.token'), ''), json_extract_string(body, '$.id')) AS event_id,
    CASE
      WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0
        THEN CAST(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT) AS VARCHAR)
      WHEN coalesce(json_extract_string(body, '$.contact_email'), '') <> '' THEN json_extract_string(body, '$.contact_email')
      WHEN coalesce(json_extract_string(body, '$.email'), '') <> '' THEN json_extract_string(body, '$.email')
      ELSE 'order_' || coalesce(json_extract_string(body, '$.id'), '') END AS customer_id, shop_domain AS account_id, 'cart_abandoned' AS event_type,
    TRY_CAST(json_extract_string(body, '$.created_at') AS TIMESTAMPTZ) AS ts, CAST(NULL AS VARCHAR) AS campaign_id,
    json_extract_string(body, '$.line_items[0].product_id') AS product_id,
    NULLIF(json_extract_string(body, '$.line_items[0].product_type'), '') AS product_category,
    CASE WHEN regexp_full_match(json_extract_string(body, '$.total_price'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(json_extract_string(body, '$.total_price') AS DOUBLE) END AS amount
  FROM objects WHERE topic = 'checkouts/create'
)
SELECT * FROM order_rows UNION ALL SELECT * FROM checkout_rows
