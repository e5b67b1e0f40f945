-- Reference result of mapping_coverage (DuckDB SQL).
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), objects AS (
  SELECT * FROM w WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), p AS (
  SELECT topic, body FROM objects WHERE topic IN ('orders/create', 'checkouts/create')
), s AS (
  SELECT topic, unnest([
    {'field': 'event_id', 'status': 'mapped'},
    {'field': 'account_id', 'status': 'mapped'},
    {'field': 'event_type', 'status': 'mapped'},
    {'field': 'customer_id', 'status': CASE WHEN coalesce(TRY_CAST(json_extract_string(body, '$.customer.id') AS BIGINT), 0) <> 0 OR coalesce(json_extract_string(body, '$.contact_email'), '') <> '' OR coalesce(json_extract_string(body, '$.email'), '') <> '' THEN 'mapped' ELSE 'partial' END},
    {'field': 'timestamp', 'status': CASE WHEN coalesce(json_extract_string(body, '$.created_at'), '') <> '' THEN 'mapped' ELSE 'missing' END},
    {'field': 'properties.amount', 'status': CASE WHEN coalesce(json_extract_string(body, '$.total_price'), '') <> '' THEN 'mapped' ELSE 'missing' END},
    {'field': 'properties.product_id', 'status': CASE WHEN coalesce(TRY_CAST(json_extract_string(body, '$.line_items[0].product_id') AS BIGINT), 0) <> 0 THEN 'mapped' ELSE 'missing' END},
    {'field': 'properties.product_category', 'status': CASE WHEN coalesce(json_extract_string(body, '$.line_items[0].product_type'), '') <> '' THEN 'mapped' ELSE 'missing' END},
    {'field': 'properties.campaign_id', 'status': CASE WHEN coalesce(json_extract_string(body, '$.referring_site'), '') <> '' THEN 'partial' ELSE 'unmapped' END},
    {'field': 'properties.email_subject', 'status': 'unmapped'}
  ]) AS fs FROM p
)
SELECT topic, fs.field AS field, fs.status AS status, count(*) AS payloads FROM s GROUP BY topic, fs.field, fs.status
