-- Daily amount owed to each restaurant: closed orders, current catalogue prices, exact sums rounded once.
-- needs: _first_load
s AS (
  SELECT r.restaurant_id, r.restaurant_name, CAST(o.order_ts AS DATE) AS settlement_date,
         count(DISTINCT o.order_key) AS orders_count,
         sum(p.product_price * f.quantity) AS total,
         sum(f.bonus_payment) AS bonus_payment,
         sum(f.bonus_grant) AS bonus_grant,
         sum(f.total_sum * 0.25) AS fee,
         sum(f.total_sum - f.total_sum * 0.25 - f.bonus_payment) AS reward
  FROM fct f
  JOIN dm_products p ON p.product_id = f.product_id
  JOIN dm_orders o ON o.order_key = f.order_key
  JOIN dm_restaurants r ON r.restaurant_id = o.restaurant_id
  WHERE upper(o.order_status) = 'CLOSED'
  GROUP BY ALL)
SELECT restaurant_id, restaurant_name, settlement_date, CAST(orders_count AS INTEGER) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(bonus_payment AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(bonus_grant AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
       CAST(fee AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(reward AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM s
WHERE total >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0 AND fee >= 0 AND reward >= 0
