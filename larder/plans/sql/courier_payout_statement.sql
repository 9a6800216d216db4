-- Each delivery's part of its courier's monthly payout, from single sales lines, next to the month's own figures.
-- needs: _first_load
r AS (
  SELECT d.delivery_id, d.order_key, d.courier_id, CAST(year(o.order_ts) AS INTEGER) AS y, CAST(month(o.order_ts) AS INTEGER) AS m,
         d.rate, d.tip_sum, f.total_sum AS amount
  FROM dm_deliveries d JOIN dm_orders o ON o.order_key = d.order_key LEFT JOIN fct f ON f.order_key = d.order_key),
t AS (SELECT *, sum(rate) OVER k AS rs, count(*) OVER k AS rn FROM r WINDOW k AS (PARTITION BY courier_id, y, m)),
p AS (
  SELECT *, CASE WHEN amount IS NULL THEN NULL
                 WHEN rs * 10 < rn * 40 THEN greatest(amount * 0.05, 100) WHEN rs * 10 < rn * 45 THEN greatest(amount * 0.07, 150)
                 WHEN rs * 10 < rn * 49 THEN greatest(amount * 0.08, 175) ELSE greatest(amount * 0.10, 200) END AS pay,
         CAST(CAST((200 * rs + rn) // (2 * rn) AS DECIMAL(18,0)) / 100 AS DECIMAL(3,2)) AS mean
  FROM t),
s AS (SELECT *, sum(pay) OVER k AS pays, sum(tip_sum) OVER k AS tips FROM p WINDOW k AS (PARTITION BY courier_id, y, m))
SELECT delivery_id, order_key, courier_id, y AS settlement_year, m AS settlement_month, rate, CAST(count(amount) AS INTEGER) AS lines,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(24,2)) AS order_sum, CAST(coalesce(sum(pay), 0) AS DECIMAL(24,4)) AS delivery_sum,
       CAST(sum(tip_sum) AS DECIMAL(24,2)) AS tips_sum, CAST(coalesce(sum(pay), 0) + sum(tip_sum) * 0.95 AS DECIMAL(24,4)) AS reward_sum,
       mean AS rate_avg, CAST(pays AS DECIMAL(14,2)) AS courier_order_sum, CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(pays + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM s WHERE pays IS NOT NULL AND mean >= 1
GROUP BY delivery_id, order_key, courier_id, y, m, rate, mean, pays, tips
