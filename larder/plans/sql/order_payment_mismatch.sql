-- Closed orders whose charged amounts disagree with their loyalty transaction lines.
-- needs: _first_load
o AS (
  SELECT object_id AS order_key,
         CASE WHEN json_type(payload, '$.cost') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(payload, '$.cost') AS DECIMAL(14,2)) END AS order_cost,
         CASE WHEN json_type(payload, '$.bonus_payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(payload, '$.bonus_payment') AS DECIMAL(14,2)) END AS order_bonus_payment
  FROM stg_orders_raw WHERE upper(json_extract_string(payload, '$.final_status')) = 'CLOSED'),
l AS (SELECT order_key, CAST(sum(total_sum) AS DECIMAL(24,2)) AS lines_cost, CAST(sum(bonus_payment) AS DECIMAL(24,2)) AS lines_bonus_payment FROM chosen_lines GROUP BY order_key)
SELECT o.order_key, o.order_cost, l.lines_cost, o.order_bonus_payment, l.lines_bonus_payment
FROM o JOIN l ON l.order_key = o.order_key
WHERE o.order_cost IS NULL OR o.order_bonus_payment IS NULL OR o.order_cost <> l.lines_cost OR o.order_bonus_payment <> l.lines_bonus_payment
