-- Monthly courier ledger: tier chosen by the unrounded mean rating, per-row minimum pay, exact sums rounded once.
-- needs: _first_load, _ledger_lines
g AS (
  SELECT courier_id, courier_name, year(order_ts) AS settlement_year, month(order_ts) AS settlement_month,
         count(DISTINCT order_key) AS orders_count, sum(amount) AS total,
         sum(rate) AS rs, count(rate) AS rn, sum(tip_sum) AS tips,
         sum(CASE WHEN amount IS NOT NULL THEN greatest(amount * 0.05, 100) END) AS t0,
         sum(CASE WHEN amount IS NOT NULL THEN greatest(amount * 0.07, 150) END) AS t1,
         sum(CASE WHEN amount IS NOT NULL THEN greatest(amount * 0.08, 175) END) AS t2,
         sum(CASE WHEN amount IS NOT NULL THEN greatest(amount * 0.10, 200) END) AS t3
  FROM ledger_line_rows
  WHERE CAST(order_ts AS DATE) BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'
  GROUP BY ALL),
p AS (
  SELECT *, CASE WHEN rs * 10 < rn * 40 THEN t0 WHEN rs * 10 < rn * 45 THEN t1 WHEN rs * 10 < rn * 49 THEN t2 ELSE t3 END AS pay,
         CAST(((200 * rs + rn) // (2 * rn)) AS DECIMAL(18,0)) / 100 AS mean2
  FROM g)
SELECT courier_id, courier_name, CAST(settlement_year AS INTEGER) AS settlement_year, CAST(settlement_month AS INTEGER) AS settlement_month,
       CAST(orders_count AS INTEGER) AS orders_count, CAST(total AS DECIMAL(14,2)) AS orders_total_sum,
       CAST(mean2 AS DECIMAL(3,2)) AS rate_avg, CAST(total * 0.25 AS DECIMAL(14,2)) AS order_processing_fee,
       CAST(pay AS DECIMAL(14,2)) AS courier_order_sum, CAST(tips AS DECIMAL(14,2)) AS courier_tips_sum,
       CAST(pay + tips * 0.95 AS DECIMAL(14,2)) AS courier_reward_sum
FROM p
WHERE total IS NOT NULL AND pay IS NOT NULL AND CAST(mean2 AS DECIMAL(3,2)) >= 1
