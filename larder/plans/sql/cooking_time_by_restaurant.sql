-- Minutes between the first OPEN and first DELIVERING status per restaurant and month of opening.
-- needs: _first_load
st AS (
  SELECT o.object_id, json_extract_string(e.value, '$.status') AS status, TRY_CAST(json_extract_string(e.value, '$.dttm') AS TIMESTAMP) AS dttm,
         CAST(e.key AS INTEGER) AS pos
  FROM stg_orders_raw o, json_each(o.payload, '$.statuses') e WHERE json_type(o.payload, '$.statuses') = 'ARRAY'),
f AS (
  SELECT object_id, arg_min(dttm, pos) FILTER (WHERE status = 'OPEN') AS open_ts, arg_min(dttm, pos) FILTER (WHERE status = 'DELIVERING') AS out_ts
  FROM st GROUP BY object_id),
t AS (
  SELECT d.restaurant_id, f.open_ts, epoch_us(f.out_ts - f.open_ts) / 6e7 AS minutes
  FROM f JOIN orders_decoded d ON d.order_key = f.object_id
  WHERE f.open_ts IS NOT NULL AND f.out_ts IS NOT NULL AND d.restaurant_id IS NOT NULL)
SELECT restaurant_id, CAST(year(open_ts) AS INTEGER) AS year, CAST(month(open_ts) AS INTEGER) AS month, count(*) AS orders,
       avg(minutes) AS avg_minutes, min(minutes) AS min_minutes, max(minutes) AS max_minutes
FROM t GROUP BY ALL
