-- Every load cursor after first full loads: greatest ids, and full-precision greatest times of what each job read.
-- needs: _first_load
runs AS (
  SELECT json_extract_string(item, '$._id') AS object_id, fetched_at, max(json_extract_string(item, '$.name')) AS content
  FROM courier_feed WHERE json_valid(item) AND json_extract_string(item, '$._id') IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, lag(content) OVER (PARTITION BY object_id ORDER BY fetched_at) AS prev FROM runs),
couriers AS (SELECT object_id, max(fetched_at) FILTER (WHERE prev IS NULL OR prev IS DISTINCT FROM content) AS processed_ts FROM m GROUP BY 1),
c AS (
  SELECT 'stg_bonus_events' AS workflow_key, (SELECT max(id) FROM bonus_outbox) AS last_id, CAST(NULL AS TIMESTAMP) AS last_ts
  UNION ALL SELECT 'stg_bonus_ranks', (SELECT max(id) FROM bonus_ranks), NULL
  UNION ALL SELECT 'stg_bonus_users', (SELECT max(id) FROM bonus_users), NULL
  UNION ALL SELECT k, NULL, (SELECT max(update_ts) FROM stg_users_raw) FROM (VALUES ('stg_users'), ('dm_users')) t(k)
  UNION ALL SELECT k, NULL, (SELECT max(update_ts) FROM stg_restaurants_raw) FROM (VALUES ('stg_restaurants'), ('dm_restaurants'), ('dm_products')) t(k)
  UNION ALL SELECT k, NULL, (SELECT max(update_ts) FROM stg_orders_raw) FROM (VALUES ('stg_orders'), ('dm_orders'), ('dm_timestamps_orders')) t(k)
  UNION ALL SELECT k, NULL, (SELECT max(delivery_ts) FROM stg_deliveries_raw) FROM (VALUES ('stg_deliveries'), ('dm_deliveries'), ('dm_timestamps_deliveries')) t(k)
  UNION ALL SELECT 'fct_product_sales', NULL, (SELECT max(event_ts) FROM bonus_outbox)
  UNION ALL SELECT 'dm_couriers', NULL, (SELECT max(processed_ts) FROM couriers))
SELECT workflow_key, last_id, last_ts FROM c
