-- Keys that occur more than once where a load requires one.
-- needs: _first_load
SELECT 'menu_product' AS "check", restaurant_id || '/' || json_extract_string(e, '$._id') AS key, count(*) AS n
FROM menu_raw GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'product_two_restaurants', json_extract_string(e, '$._id'), count(DISTINCT restaurant_id) FROM menu_raw GROUP BY 1, 2 HAVING count(DISTINCT restaurant_id) > 1
UNION ALL SELECT 'event_product', CAST(id AS VARCHAR) || '/' || json_extract_string(e, '$.product_id'), count(*) FROM event_lines GROUP BY 1, 2 HAVING count(*) > 1
UNION ALL SELECT 'version_conflict', t || '/' || object_id || '/' || strftime(update_ts, '%Y-%m-%d %H:%M:%S.%g'), count(DISTINCT payload)
FROM (SELECT 'user_docs' AS t, * FROM user_docs UNION ALL SELECT 'restaurant_docs', * FROM restaurant_docs UNION ALL SELECT 'order_docs', * FROM order_docs)
GROUP BY 1, 2 HAVING count(DISTINCT payload) > 1
