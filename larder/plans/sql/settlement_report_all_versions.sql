-- Daily settlement keeping sales of closed versions, each line priced with the version valid at order time.
-- needs: _first_load, _history
s AS (
  SELECT o.restaurant_id, CAST(o.order_ts AS DATE) AS settlement_date,
         count(DISTINCT o.order_key) AS orders_count,
         sum(p.product_price * l.quantity) AS total,
         sum(l.bonus_payment) AS bonus_payment, sum(l.bonus_grant) AS bonus_grant,
         sum(l.total_sum * 0.25) AS fee, sum(l.total_sum - l.total_sum * 0.25 - l.bonus_payment) AS reward
  FROM chosen_lines l
  JOIN dm_orders o ON o.order_key = l.order_key
  JOIN phist p ON p.product_id = l.product_id AND p.active_from <= o.order_ts AND o.order_ts <= p.active_to
  WHERE upper(o.order_status) = 'CLOSED'
  GROUP BY ALL)
SELECT s.restaurant_id, r.restaurant_name, settlement_date, CAST(orders_count AS INTEGER) AS orders_count,
       CAST(total AS DECIMAL(14,2)) AS orders_total_sum, CAST(bonus_payment AS DECIMAL(14,2)) AS orders_bonus_payment_sum,
       CAST(bonus_grant AS DECIMAL(14,2)) AS orders_bonus_granted_sum, CAST(fee AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(reward AS DECIMAL(14,2)) AS restaurant_reward_sum
FROM s JOIN (SELECT * FROM rhist WHERE active_to = TIMESTAMP '2099-12-31 00:00:00') r ON r.restaurant_id = s.restaurant_id
WHERE total >= 0 AND bonus_payment >= 0 AND bonus_grant >= 0 AND fee >= 0 AND reward >= 0
