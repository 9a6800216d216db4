stg_users_raw AS (
  SELECT object_id, update_ts, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, exported_at DESC, payload DESC) AS rn
    FROM user_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
stg_restaurants_raw AS (
  SELECT object_id, update_ts, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, exported_at DESC, payload DESC) AS rn
    FROM restaurant_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
stg_orders_raw AS (
  SELECT object_id, update_ts, payload FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id ORDER BY update_ts DESC, exported_at DESC, payload DESC) AS rn
    FROM order_docs WHERE update_ts > TIMESTAMP '2022-01-01 00:00:00') WHERE rn = 1),
stg_deliveries_raw AS (
  SELECT delivery_id, item, delivery_ts FROM (
    SELECT json_extract_string(item, '$.delivery_id') AS delivery_id, item,
           TRY_CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP) AS delivery_ts,
           row_number() OVER (PARTITION BY json_extract_string(item, '$.delivery_id') ORDER BY fetched_at DESC, item DESC) AS rn
    FROM delivery_feed
    WHERE json_valid(item) AND json_extract_string(item, '$.delivery_id') IS NOT NULL
      AND TRY_CAST(json_extract_string(item, '$.delivery_ts') AS TIMESTAMP) IS NOT NULL) WHERE rn = 1),
stg_couriers_raw AS (
  SELECT courier_id, item FROM (
    SELECT json_extract_string(item, '$._id') AS courier_id, item,
           row_number() OVER (PARTITION BY json_extract_string(item, '$._id') ORDER BY fetched_at DESC, json_extract_string(item, '$.name') DESC) AS rn
    FROM courier_feed WHERE json_valid(item) AND json_extract_string(item, '$._id') IS NOT NULL) WHERE rn = 1),
dm_users AS (
  SELECT object_id AS user_id, json_extract_string(payload, '$.name') AS user_name, json_extract_string(payload, '$.login') AS user_login
  FROM stg_users_raw
  WHERE coalesce(json_type(payload, '$.name'), 'NULL') <> 'NULL' AND coalesce(json_type(payload, '$.login'), 'NULL') <> 'NULL'),
dm_restaurants AS (
  SELECT object_id AS restaurant_id, json_extract_string(payload, '$.name') AS restaurant_name, update_ts AS active_from,
         TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM stg_restaurants_raw WHERE coalesce(json_type(payload, '$.name'), 'NULL') <> 'NULL'),
menu_raw AS (
  SELECT r.object_id AS restaurant_id, r.update_ts, CAST(e.key AS INTEGER) AS idx, e.value AS e
  FROM stg_restaurants_raw r, json_each(r.payload, '$.menu') e
  WHERE json_type(r.payload, '$.menu') = 'ARRAY'),
menu_valid AS (
  SELECT restaurant_id, update_ts, json_extract_string(e, '$._id') AS product_id, json_extract_string(e, '$.name') AS product_name,
         CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) AS product_price
  FROM menu_raw
  WHERE json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    AND CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) >= 0
    AND restaurant_id IN (SELECT restaurant_id FROM dm_restaurants)),
dm_products AS (
  SELECT restaurant_id, product_id, product_name, product_price, update_ts AS active_from, TIMESTAMP '2099-12-31 00:00:00' AS active_to
  FROM (SELECT restaurant_id, update_ts, product_id, any_value(product_name) AS product_name, any_value(product_price) AS product_price
        FROM menu_valid GROUP BY restaurant_id, update_ts, product_id HAVING count(DISTINCT (product_name, product_price)) = 1)
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY update_ts DESC, restaurant_id DESC) = 1),
instants AS (
  SELECT TRY_CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS ts FROM stg_orders_raw
  UNION SELECT delivery_ts FROM stg_deliveries_raw),
dm_timestamps AS (
  SELECT DISTINCT ts FROM instants WHERE ts IS NOT NULL AND year(ts) BETWEEN 2022 AND 2499),
orders_decoded AS (
  SELECT object_id AS order_key, json_extract_string(payload, '$.user.id') AS user_id,
         coalesce(json_extract_string(payload, '$.restaurant.id'),
                  json_extract_string(json_extract_string(payload, '$.restaurant'), '$.id')) AS restaurant_id,
         TRY_CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS order_ts,
         json_extract_string(payload, '$.date') AS date_text,
         json_extract_string(payload, '$.final_status') AS order_status
  FROM stg_orders_raw),
dm_orders AS (
  SELECT o.* EXCLUDE (date_text) FROM orders_decoded o
  JOIN dm_users u ON u.user_id = o.user_id
  JOIN dm_restaurants r ON r.restaurant_id = o.restaurant_id
  JOIN dm_timestamps t ON t.ts = o.order_ts),
dm_couriers AS (
  SELECT courier_id, json_extract_string(item, '$.name') AS courier_name FROM stg_couriers_raw
  WHERE coalesce(json_type(item, '$.name'), 'NULL') <> 'NULL'),
deliveries_decoded AS (
  SELECT delivery_id, json_extract_string(item, '$.order_id') AS order_key, json_extract_string(item, '$.courier_id') AS courier_id,
         delivery_ts, json_extract_string(item, '$.address') AS address,
         CAST(json_extract_string(item, '$.rate') AS SMALLINT) AS rate,
         CAST(json_extract_string(item, '$.tip_sum') AS DECIMAL(14,2)) AS tip_sum
  FROM stg_deliveries_raw
  WHERE json_type(item, '$.rate') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract_string(item, '$.rate') AS BIGINT) BETWEEN 0 AND 5
    AND json_type(item, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract_string(item, '$.tip_sum') AS DECIMAL(14,2)) >= 0),
dm_deliveries AS (
  SELECT d.* FROM deliveries_decoded d
  JOIN dm_orders o ON o.order_key = d.order_key
  JOIN dm_couriers c ON c.courier_id = d.courier_id
  JOIN dm_timestamps t ON t.ts = d.delivery_ts),
event_lines AS (
  SELECT o.id, o.event_ts, json_extract_string(o.event_value, '$.order_id') AS order_key, CAST(e.key AS INTEGER) AS idx, e.value AS e
  FROM (SELECT * FROM bonus_outbox WHERE json_valid(event_value)) o, json_each(o.event_value, '$.product_payments') e
  WHERE json_type(o.event_value, '$.product_payments') = 'ARRAY'),
line_checks AS (
  SELECT *, json_extract_string(e, '$.product_id') AS product_id,
         json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') AS qty_ok,
         (json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(e, '$.product_cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
          AND json_type(e, '$.bonus_payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND json_type(e, '$.bonus_grant') IN ('UBIGINT', 'BIGINT', 'DOUBLE')) AS money_ok,
         count(*) OVER (PARTITION BY id, json_extract_string(e, '$.product_id')) AS repeats
  FROM event_lines),
valid_lines AS (
  SELECT id, event_ts, order_key, idx, product_id,
         CAST(json_extract_string(e, '$.quantity') AS INTEGER) AS quantity,
         CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) AS price,
         CAST(json_extract_string(e, '$.product_cost') AS DECIMAL(14,2)) AS total_sum,
         CAST(json_extract_string(e, '$.bonus_payment') AS DECIMAL(14,2)) AS bonus_payment,
         CAST(json_extract_string(e, '$.bonus_grant') AS DECIMAL(14,2)) AS bonus_grant
  FROM line_checks WHERE qty_ok AND money_ok AND repeats = 1),
chosen_lines AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id, order_key ORDER BY event_ts DESC, id DESC) AS rn FROM valid_lines)
  WHERE rn = 1),
fct AS (
  SELECT l.* FROM chosen_lines l
  JOIN dm_products p ON p.product_id = l.product_id
  JOIN dm_orders o ON o.order_key = l.order_key),
