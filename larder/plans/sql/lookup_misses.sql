-- Staged records dropped by a dimension lookup, one row per failed reference.
-- needs: _first_load
m AS (
  SELECT 'dm_orders' AS job, order_key AS source_key, 'user' AS ref_kind, user_id AS ref_value FROM orders_decoded
  WHERE user_id IS NULL OR user_id NOT IN (SELECT user_id FROM dm_users)
  UNION ALL SELECT 'dm_orders', order_key, 'restaurant', restaurant_id FROM orders_decoded
  WHERE restaurant_id IS NULL OR restaurant_id NOT IN (SELECT restaurant_id FROM dm_restaurants)
  UNION ALL SELECT 'dm_orders', order_key, 'timestamp', date_text FROM orders_decoded
  WHERE order_ts IS NULL OR order_ts NOT IN (SELECT ts FROM dm_timestamps)
  UNION ALL SELECT 'fct_product_sales', coalesce(order_key, '') || '/' || coalesce(product_id, ''), 'product', product_id FROM chosen_lines
  WHERE product_id IS NULL OR product_id NOT IN (SELECT product_id FROM dm_products)
  UNION ALL SELECT 'fct_product_sales', coalesce(order_key, '') || '/' || coalesce(product_id, ''), 'order', order_key FROM chosen_lines
  WHERE order_key IS NULL OR order_key NOT IN (SELECT order_key FROM dm_orders)
  UNION ALL SELECT 'dm_deliveries', delivery_id, 'order', order_key FROM deliveries_decoded
  WHERE order_key IS NULL OR order_key NOT IN (SELECT order_key FROM dm_orders)
  UNION ALL SELECT 'dm_deliveries', delivery_id, 'courier', courier_id FROM deliveries_decoded
  WHERE courier_id IS NULL OR courier_id NOT IN (SELECT courier_id FROM dm_couriers)
  UNION ALL SELECT 'dm_deliveries', delivery_id, 'timestamp', CAST(delivery_ts AS VARCHAR) FROM deliveries_decoded
  WHERE delivery_ts NOT IN (SELECT ts FROM dm_timestamps))
SELECT DISTINCT * FROM m
