-- Reference result of attribute_campaigns (DuckDB SQL).
WITH w AS (
  SELECT *, row_number() OVER () - 1 AS row_position FROM webhooks
), objects AS (
  SELECT * FROM w WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
), u AS (
  SELECT row_position, TRY_CAST(json_extract_string(body, '$.id') AS BIGINT) AS order_id,
    CASE WHEN contains(json_extract_string(body, '$.referring_site'), 'utm_campaign=') THEN
      regexp_replace(list_filter(string_split(string_split(json_extract_string(body, '$.referring_site'), '?')[-1], '&'), lambda p: starts_with(p, 'utm_campaign='))[1], '^utm_campaign=', '') END AS from_referrer,
    CASE WHEN contains(json_extract_string(body, '$.landing_site'), 'utm_campaign=') THEN
      regexp_replace(list_filter(string_split(string_split(json_extract_string(body, '$.landing_site'), '?')[-1], '&'), lambda p: starts_with(p, 'utm_campaign='))[1], '^utm_campaign=', '') END AS from_landing
  FROM objects WHERE topic = 'orders/create'
)
SELECT CAST(row_position AS BIGINT) AS row_position, order_id, coalesce(from_referrer, from_landing) AS campaign_id FROM u
