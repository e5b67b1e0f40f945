-- Reference result of validate_events (DuckDB SQL).
WITH e AS (SELECT *, row_number() OVER () - 1 AS row_position FROM customer_events), r AS (
  SELECT row_position, event_id,
    CASE WHEN event_id IS NULL OR event_id = '' THEN 'missing_event_id'
         WHEN customer_id IS NULL OR customer_id = '' THEN 'missing_customer_id'
         WHEN account_id IS NULL OR account_id = '' THEN 'missing_account_id'
         WHEN "timestamp" IS NULL THEN 'missing_timestamp'
         WHEN event_type IS NULL OR event_type NOT IN ('page_viewed','email_opened','link_clicked','cart_abandoned','purchase_made','unsubscribed') THEN 'bad_event_type' END AS reason
  FROM e
)
SELECT CAST(row_position AS BIGINT) AS row_position, event_id, reason IS NULL AS valid, reason FROM r
