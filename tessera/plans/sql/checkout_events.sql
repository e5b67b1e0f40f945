-- Reference result of checkout_events (DuckDB SQL).
WITH objects AS (
  SELECT topic, shop_domain, body FROM webhooks
  WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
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
SELECT * FROM checkout_rows
