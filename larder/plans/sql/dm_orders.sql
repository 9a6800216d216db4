-- Orders whose user, current restaurant and order instant all resolve.
-- columns: natural
-- needs: _first_load
SELECT order_key, user_id, restaurant_id, order_ts, order_status FROM dm_orders
