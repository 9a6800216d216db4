-- Five best-selling dishes per restaurant and month by charged revenue of closed orders.
-- needs: _first_load
r AS (
  SELECT o.restaurant_id, CAST(year(o.order_ts) AS INTEGER) AS order_year, CAST(month(o.order_ts) AS INTEGER) AS order_month,
         f.product_id, CAST(sum(f.total_sum) AS DECIMAL(24,2)) AS revenue
  FROM fct f JOIN dm_orders o ON o.order_key = f.order_key WHERE upper(o.order_status) = 'CLOSED' GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY restaurant_id, order_year, order_month ORDER BY revenue DESC, product_id ASC) AS INTEGER) AS rank FROM r)
SELECT restaurant_id, order_year, order_month, rank, product_id, revenue FROM k WHERE rank <= 5
