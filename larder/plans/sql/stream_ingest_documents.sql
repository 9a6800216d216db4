-- Streamed document versions end as the one-shot staging of each document table.
-- columns: natural
-- needs: _first_load
SELECT 'user_docs' AS source, object_id, update_ts FROM stg_users_raw
UNION ALL SELECT 'restaurant_docs', object_id, update_ts FROM stg_restaurants_raw
UNION ALL SELECT 'order_docs', object_id, update_ts FROM stg_orders_raw
