-- Reference result of unmapped_fields (DuckDB SQL).
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), objects AS (
  SELECT * FROM w WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), p AS (
  SELECT topic, body FROM objects WHERE topic IN ('orders/create', 'checkouts/create')
), paths AS (
  SELECT topic, body, list_distinct(list_concat(
    json_keys(body),
    CASE WHEN json_type(body, '$.customer') = 'OBJECT' THEN list_transform(json_keys(body, '$.customer'), lambda k: 'customer.' || k) ELSE [] END,
    CASE WHEN json_type(body, '$.shipping_address') = 'OBJECT' THEN list_transform(json_keys(body, '$.shipping_address'), lambda k: 'shipping_address.' || k) ELSE [] END,
    CASE WHEN json_type(body, '$.billing_address') = 'OBJECT' THEN list_transform(json_keys(body, '$.billing_address'), lambda k: 'billing_address.' || k) ELSE [] END,
    CASE WHEN json_type(body, '$.line_items[0]') = 'OBJECT' THEN list_transform(json_keys(body, '$.line_items[0]'), lambda k: 'line_items[].' || k) ELSE [] END)) AS all_paths,
    list_concat(
      CASE WHEN topic = 'orders/create' THEN ['id'] ELSE ['token', 'id'] END,
      ['customer.id', 'contact_email', 'email', 'created_at', 'total_price', 'line_items[].product_id', 'line_items[].product_type'],
      CASE WHEN coalesce(json_extract_string(body, '$.referring_site'), '') <> '' THEN ['referring_site'] ELSE [] END) AS used
  FROM p
), unused AS (
  SELECT topic, unnest(list_filter(all_paths, lambda x: NOT list_contains(used, x))) AS path FROM paths
)
SELECT topic, path, count(*) AS payloads, path IN ('discount_codes', 'shipping_address', 'billing_address', 'fulfillment_status', 'financial_status', 'tags', 'note', 'tax_lines', 'shipping_lines', 'currency', 'line_items[].quantity', 'line_items[].sku', 'line_items[].title', 'line_items[].variant_id', 'line_items[].variant_title', 'line_items[].vendor', 'customer.email', 'customer.first_name', 'customer.last_name', 'customer.tags', 'customer.orders_count', 'customer.total_spent') AS notable
FROM unused GROUP BY topic, path
