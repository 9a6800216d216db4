-- Required fields missing or JSON null in the latest staged records; empty text counts as present.
-- needs: _first_load
SELECT 'stg_users' AS source, object_id, 'name' AS field FROM stg_users_raw WHERE coalesce(json_type(payload, '$.name'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_users', object_id, 'login' FROM stg_users_raw WHERE coalesce(json_type(payload, '$.login'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_restaurants', object_id, 'name' FROM stg_restaurants_raw WHERE coalesce(json_type(payload, '$.name'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_orders', object_id, 'date' FROM stg_orders_raw WHERE coalesce(json_type(payload, '$.date'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_orders', object_id, 'final_status' FROM stg_orders_raw WHERE coalesce(json_type(payload, '$.final_status'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_orders', object_id, 'user.id' FROM stg_orders_raw WHERE coalesce(json_type(payload, '$.user.id'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_orders', order_key, 'restaurant.id' FROM orders_decoded WHERE restaurant_id IS NULL
UNION ALL SELECT 'stg_couriers', courier_id, 'name' FROM stg_couriers_raw WHERE coalesce(json_type(item, '$.name'), 'NULL') = 'NULL'
UNION ALL SELECT 'stg_deliveries', delivery_id, f FROM stg_deliveries_raw,
  (VALUES ('order_id'), ('courier_id'), ('address'), ('delivery_ts'), ('rate'), ('tip_sum')) AS t(f)
  WHERE coalesce(json_type(item, '$.' || f), 'NULL') = 'NULL'
