-- Orders per order date and upper-cased current status.
-- needs: _first_load
SELECT CAST(order_ts AS DATE) AS order_date, upper(order_status) AS status, count(*) AS orders
FROM orders_decoded WHERE order_ts IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL
