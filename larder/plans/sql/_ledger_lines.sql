ledger_line_rows AS (
  SELECT c.courier_id, c.courier_name, o.order_key, o.order_ts, d.rate, d.tip_sum, f.total_sum AS amount
  FROM dm_deliveries d
  JOIN dm_orders o ON o.order_key = d.order_key
  JOIN dm_couriers c ON c.courier_id = d.courier_id
  LEFT JOIN fct f ON f.order_key = d.order_key),
ledger_order_rows AS (
  SELECT c.courier_id, c.courier_name, o.order_key, o.order_ts, d.rate, d.tip_sum, coalesce(t.amount, 0) AS amount
  FROM dm_deliveries d
  JOIN dm_orders o ON o.order_key = d.order_key
  JOIN dm_couriers c ON c.courier_id = d.courier_id
  LEFT JOIN (SELECT order_key, sum(total_sum) AS amount FROM fct GROUP BY order_key) t ON t.order_key = d.order_key),
