-- Seconds from order placement to delivery per restaurant and order month.
-- needs: _first_load
p AS (
  SELECT o.restaurant_id, o.order_ts, epoch_us(d.delivery_ts - o.order_ts) / 1e6 AS seconds
  FROM stg_deliveries_raw d JOIN orders_decoded o ON o.order_key = json_extract_string(d.item, '$.order_id')
  WHERE o.order_ts IS NOT NULL AND o.restaurant_id IS NOT NULL)
SELECT restaurant_id, CAST(year(order_ts) AS INTEGER) AS order_year, CAST(month(order_ts) AS INTEGER) AS order_month,
       count(*) AS deliveries, avg(seconds) AS avg_seconds, max(seconds) AS max_seconds,
       avg(CASE WHEN seconds > 3600 THEN 1.0 ELSE 0.0 END) AS late_share
FROM p GROUP BY ALL
