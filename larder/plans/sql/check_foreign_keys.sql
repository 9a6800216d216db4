-- References between source records that resolve to nothing; absent references are not checked.
WITH ev AS (
  SELECT id, json_extract_string(event_value, '$.user_id') AS user_id FROM bonus_outbox
  WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
o AS (
  SELECT object_id, json_extract_string(payload, '$.user.id') AS user_id,
         coalesce(json_extract_string(payload, '$.restaurant.id'), json_extract_string(json_extract_string(payload, '$.restaurant'), '$.id')) AS restaurant_id
  FROM order_docs WHERE json_valid(payload)),
d AS (
  SELECT json_extract_string(item, '$.delivery_id') AS delivery_id, json_extract_string(item, '$.order_id') AS order_id,
         json_extract_string(item, '$.courier_id') AS courier_id
  FROM delivery_feed WHERE json_valid(item)),
c AS (SELECT DISTINCT json_extract_string(item, '$._id') AS courier_id FROM courier_feed WHERE json_valid(item))
SELECT DISTINCT * FROM (
  SELECT 'loyalty_user_to_user' AS reference, CAST(id AS VARCHAR) AS child_key, order_user_id AS missing_value FROM bonus_users
  WHERE order_user_id IS NOT NULL AND order_user_id NOT IN (SELECT object_id FROM user_docs)
  UNION ALL SELECT 'event_to_loyalty_user', CAST(id AS VARCHAR), user_id FROM ev
  WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT CAST(id AS VARCHAR) FROM bonus_users)
  UNION ALL SELECT 'order_to_user', object_id, user_id FROM o WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT object_id FROM user_docs)
  UNION ALL SELECT 'order_to_restaurant', object_id, restaurant_id FROM o
  WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT object_id FROM restaurant_docs)
  UNION ALL SELECT 'delivery_to_order', delivery_id, order_id FROM d WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT object_id FROM order_docs)
  UNION ALL SELECT 'delivery_to_courier', delivery_id, courier_id FROM d
  WHERE courier_id IS NOT NULL AND courier_id NOT IN (SELECT courier_id FROM c WHERE courier_id IS NOT NULL))
