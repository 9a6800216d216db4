-- Document versions exported after a newer version of the same document had been exported.
WITH d AS (
  SELECT 'user_docs' AS table_name, object_id, update_ts, exported_at FROM user_docs
  UNION SELECT 'restaurant_docs', object_id, update_ts, exported_at FROM restaurant_docs
  UNION SELECT 'order_docs', object_id, update_ts, exported_at FROM order_docs),
s AS (
  SELECT a.table_name, a.object_id, a.update_ts, a.exported_at,
         (SELECT max(b.update_ts) FROM d b WHERE b.table_name = a.table_name AND b.object_id = a.object_id AND b.exported_at < a.exported_at) AS newest_seen
  FROM d a)
SELECT * FROM s WHERE newest_seen > update_ts
