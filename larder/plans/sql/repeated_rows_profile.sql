-- Rows, distinct rows and distinct natural keys per source table.
SELECT 'bonus_outbox' AS table_name, (SELECT count(*) FROM bonus_outbox) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM bonus_outbox)) AS distinct_rows, (SELECT count(DISTINCT id) FROM bonus_outbox) AS distinct_keys
UNION ALL SELECT 'bonus_users', (SELECT count(*) FROM bonus_users), (SELECT count(*) FROM (SELECT DISTINCT * FROM bonus_users)), (SELECT count(DISTINCT id) FROM bonus_users)
UNION ALL SELECT 'user_docs', (SELECT count(*) FROM user_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM user_docs)), (SELECT count(DISTINCT object_id) FROM user_docs)
UNION ALL SELECT 'restaurant_docs', (SELECT count(*) FROM restaurant_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM restaurant_docs)), (SELECT count(DISTINCT object_id) FROM restaurant_docs)
UNION ALL SELECT 'order_docs', (SELECT count(*) FROM order_docs), (SELECT count(*) FROM (SELECT DISTINCT * FROM order_docs)), (SELECT count(DISTINCT object_id) FROM order_docs)
UNION ALL SELECT 'courier_feed', (SELECT count(*) FROM courier_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM courier_feed)), (SELECT count(DISTINCT json_extract_string(item, '$._id')) FROM courier_feed WHERE json_valid(item))
UNION ALL SELECT 'delivery_feed', (SELECT count(*) FROM delivery_feed), (SELECT count(*) FROM (SELECT DISTINCT * FROM delivery_feed)), (SELECT count(DISTINCT json_extract_string(item, '$.delivery_id')) FROM delivery_feed WHERE json_valid(item))
