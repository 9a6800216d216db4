-- Closed orders per order-system user: count, first and last order time, total paid, and whether the user is known.
-- needs: _first_load
o AS (
  SELECT json_extract_string(payload, '$.user.id') AS user_id, TRY_CAST(json_extract_string(payload, '$.date') AS TIMESTAMP) AS order_ts,
         CASE WHEN json_type(payload, '$.payment') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(payload, '$.payment') AS DECIMAL(14,2)) END AS payment
  FROM stg_orders_raw WHERE upper(json_extract_string(payload, '$.final_status')) = 'CLOSED')
SELECT user_id, count(*) AS orders, min(order_ts) AS first_order, max(order_ts) AS last_order,
       CAST(coalesce(sum(payment), 0) AS DECIMAL(24,2)) AS paid,
       user_id IN (SELECT object_id FROM user_docs) AS known_user
FROM o WHERE user_id IS NOT NULL GROUP BY user_id
