-- Daily settlements summed per restaurant and month, plus all-restaurant month totals.
-- needs: _first_load
s AS (
  SELECT r.restaurant_id, CAST(o.order_ts AS DATE) AS settlement_date, count(DISTINCT o.order_key) AS orders_count,
         CAST(sum(p.product_price * f.quantity) AS DECIMAL(14,2)) AS orders_total_sum,
         CAST(sum(f.bonus_payment) AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
         CAST(sum(f.bonus_grant) AS DECIMAL(14,2)) AS orders_bonus_granted_sum,
         CAST(sum(f.total_sum * 0.25) AS DECIMAL(14,2)) AS order_processing_fee,
         CAST(sum(f.total_sum - f.total_sum * 0.25 - f.bonus_payment) AS DECIMAL(14,2)) AS restaurant_reward_sum
  FROM fct f JOIN dm_products p ON p.product_id = f.product_id JOIN dm_orders o ON o.order_key = f.order_key
  JOIN dm_restaurants r ON r.restaurant_id = o.restaurant_id
  WHERE upper(o.order_status) = 'CLOSED' GROUP BY ALL),
k AS (SELECT * FROM s WHERE orders_total_sum >= 0 AND orders_bonus_payment_sum >= 0 AND orders_bonus_granted_sum >= 0
      AND order_processing_fee >= 0 AND restaurant_reward_sum >= 0)
SELECT restaurant_id, CAST(year(settlement_date) AS INTEGER) AS settlement_year, CAST(month(settlement_date) AS INTEGER) AS settlement_month,
       CAST(count(*) AS INTEGER) AS days, CAST(sum(orders_count) AS BIGINT) AS orders_count,
       CAST(sum(orders_total_sum) AS DECIMAL(24,2)) AS orders_total_sum, CAST(sum(orders_bonus_payment_sum) AS DECIMAL(24,2)) AS orders_bonus_payment_sum,
       CAST(sum(orders_bonus_granted_sum) AS DECIMAL(24,2)) AS orders_bonus_granted_sum, CAST(sum(order_processing_fee) AS DECIMAL(24,2)) AS order_processing_fee,
       CAST(sum(restaurant_reward_sum) AS DECIMAL(24,2)) AS restaurant_reward_sum
FROM k GROUP BY GROUPING SETS ((restaurant_id, settlement_year, settlement_month), (settlement_year, settlement_month))
