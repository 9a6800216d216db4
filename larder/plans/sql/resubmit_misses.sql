-- An order or delivery loads on the first day on which its latest staged version is valid and all that it refers to has
-- been loaded, that day or before. What is loaded stays.
WITH documents AS (
  SELECT 'user' AS kind, * FROM user_docs UNION ALL SELECT 'restaurant', * FROM restaurant_docs UNION ALL SELECT 'order', * FROM order_docs),
arrivals AS (
  SELECT *, CAST(exported_at AS DATE) AS day,
         max((update_ts, exported_at, payload)) OVER (PARTITION BY kind, object_id ORDER BY CAST(exported_at AS DATE)) AS latest
  FROM documents WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00'),
staged AS (
  SELECT *, lead(day) OVER (PARTITION BY kind, object_id ORDER BY day) AS until
  FROM (SELECT kind, object_id, payload, min(day) AS day FROM arrivals
        WHERE (update_ts, exported_at, payload) = latest GROUP BY kind, object_id, payload, update_ts, exported_at)),
users AS (
  SELECT object_id AS user_id, min(day) AS known FROM staged
  WHERE kind = 'user' AND coalesce(json_type(payload, '$.name'), 'NULL') <> 'NULL' AND coalesce(json_type(payload, '$.login'), 'NULL') <> 'NULL'
  GROUP BY object_id),
restaurants AS (
  SELECT object_id AS restaurant_id, min(day) AS known FROM staged
  WHERE kind = 'restaurant' AND coalesce(json_type(payload, '$.name'), 'NULL') <> 'NULL' GROUP BY object_id),
orders AS (
  SELECT o.object_id AS order_key, min(greatest(o.day, u.known, r.known)) AS known
  FROM staged o
  JOIN users u ON u.user_id = json_extract_string(o.payload, '$.user.id')
  JOIN restaurants r ON r.restaurant_id = coalesce(json_extract_string(o.payload, '$.restaurant.id'),
                                                   json_extract_string(json_extract_string(o.payload, '$.restaurant'), '$.id'))
  WHERE o.kind = 'order' AND year(TRY_CAST(json_extract_string(o.payload, '$.date') AS TIMESTAMP)) BETWEEN 2022 AND 2499
    AND (o.until IS NULL OR greatest(o.day, u.known, r.known) < o.until)
  GROUP BY o.object_id),
listed AS (
  SELECT json_extract_string(item, '$._id') AS courier_id, CAST(fetched_at AS DATE) AS day, item,
         row_number() OVER (PARTITION BY json_extract_string(item, '$._id'), CAST(fetched_at AS DATE)
                            ORDER BY fetched_at DESC, json_extract_string(item, '$.name') DESC) AS rn
  FROM courier_feed WHERE json_valid(item)),
couriers AS (
  SELECT courier_id, min(day) AS known FROM listed WHERE rn = 1 AND coalesce(json_type(item, '$.name'), 'NULL') <> 'NULL' GROUP BY courier_id),
read_items AS (
  SELECT json_extract_string(item, '$.delivery_id') AS delivery_id, item, CAST(fetched_at AS DATE) AS day,
         TRY_CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP) AS delivery_ts,
         row_number() OVER (PARTITION BY json_extract_string(item, '$.delivery_id'), CAST(fetched_at AS DATE) ORDER BY fetched_at DESC, item DESC) AS rn
  FROM delivery_feed
  WHERE json_valid(item) AND json_extract_string(item, '$.delivery_id') IS NOT NULL
    AND TRY_CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP) IS NOT NULL),
deliveries AS (
  SELECT *, lead(day) OVER (PARTITION BY delivery_id ORDER BY day) AS until FROM read_items WHERE rn = 1)
SELECT 'order' AS kind, order_key AS object_key FROM orders
UNION ALL
SELECT DISTINCT 'delivery', d.delivery_id
FROM deliveries d
JOIN orders o ON o.order_key = json_extract_string(d.item, '$.order_id')
JOIN couriers c ON c.courier_id = json_extract_string(d.item, '$.courier_id')
WHERE year(d.delivery_ts) BETWEEN 2022 AND 2499
  AND json_type(d.item, '$.rate') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract_string(d.item, '$.rate') AS BIGINT) BETWEEN 0 AND 5
  AND json_type(d.item, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract_string(d.item, '$.tip_sum') AS DECIMAL(14,2)) >= 0
  AND (d.until IS NULL OR greatest(d.day, o.known, c.known) < d.until)
