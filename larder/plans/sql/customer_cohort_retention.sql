-- Customers by the month of their first closed order, and how many of them order again in each later month.
-- needs: _first_load
o AS (
  SELECT user_id, date_trunc('month', order_ts) AS m FROM orders_decoded
  WHERE upper(order_status) = 'CLOSED' AND user_id IS NOT NULL AND order_ts IS NOT NULL),
cohort AS (SELECT user_id, min(m) AS c FROM o GROUP BY user_id),
size AS (SELECT c, count(*) AS n FROM cohort GROUP BY c)
SELECT CAST(year(c) AS INTEGER) AS cohort_year, CAST(month(c) AS INTEGER) AS cohort_month,
       CAST(date_diff('month', c, m) AS INTEGER) AS months_since, n AS cohort_size,
       count(DISTINCT user_id) AS customers, count(*) AS orders, count(DISTINCT user_id) / n AS retention
FROM o JOIN cohort USING (user_id) JOIN size USING (c) GROUP BY c, m, n
