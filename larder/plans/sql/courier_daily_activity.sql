-- Deliveries, distinct orders, mean rating and tips per courier and delivery day.
-- needs: _first_load
SELECT courier_id, CAST(delivery_ts AS DATE) AS delivery_date, count(*) AS deliveries, count(DISTINCT order_key) AS orders,
       avg(rate) AS rate_avg, CAST(sum(tip_sum) AS DECIMAL(24,2)) AS tips
FROM dm_deliveries GROUP BY ALL
