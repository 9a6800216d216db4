-- Staging in two runs split at 2024-02-15 by arrival: documents of the second run at or behind the first run's
-- cursor are skipped; outbox, couriers and deliveries end as in a one-shot load.
-- needs: _first_load
runs AS (
  SELECT json_extract_string(item, '$._id') AS object_id, fetched_at, max(json_extract_string(item, '$.name')) AS content
  FROM courier_feed WHERE json_valid(item) AND json_extract_string(item, '$._id') IS NOT NULL GROUP BY 1, 2),
m AS (SELECT *, lag(content) OVER (PARTITION BY object_id ORDER BY fetched_at) AS prev FROM runs),
docs AS (
  SELECT 'stg_users' AS job, * FROM user_docs UNION ALL SELECT 'stg_restaurants', * FROM restaurant_docs
  UNION ALL SELECT 'stg_orders', * FROM order_docs),
b1 AS (SELECT * FROM docs WHERE exported_at < TIMESTAMP '2024-02-15 00:00:00' AND update_ts > TIMESTAMP '2022-01-01 00:00:00'),
cur AS (SELECT job, max(update_ts) AS c FROM b1 GROUP BY job),
b2 AS (
  SELECT d.* FROM docs d LEFT JOIN cur ON cur.job = d.job
  WHERE d.exported_at >= TIMESTAMP '2024-02-15 00:00:00' AND d.update_ts > coalesce(cur.c, TIMESTAMP '2022-01-01 00:00:00'))
SELECT 'stg_bonus_events' AS job, CAST(id AS VARCHAR) AS object_key, event_ts AS version_ts FROM bonus_outbox
UNION ALL SELECT 'stg_couriers', object_id, max(fetched_at) FILTER (WHERE prev IS NULL OR prev IS DISTINCT FROM content) FROM m GROUP BY object_id
UNION ALL SELECT 'stg_deliveries', delivery_id, delivery_ts FROM stg_deliveries_raw
UNION ALL SELECT job, object_id, max(update_ts) FROM (SELECT * FROM b1 UNION ALL SELECT * FROM b2) GROUP BY job, object_id
