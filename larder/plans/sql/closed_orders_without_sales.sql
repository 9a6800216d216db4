-- Closed orders for which no usable sales line arrived, with the reason.
-- needs: _first_load
ev AS (
  SELECT json_extract_string(event_value, '$.order_id') AS order_key,
         bool_or(coalesce(json_array_length(event_value, '$.product_payments'), 0) > 0) AS has_lines
  FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value) GROUP BY 1),
vl AS (
  SELECT DISTINCT v.order_key FROM valid_lines v JOIN bonus_outbox b ON b.id = v.id WHERE b.event_type = 'bonus_transaction'),
c AS (SELECT * FROM orders_decoded WHERE upper(order_status) = 'CLOSED')
SELECT c.order_key, c.restaurant_id, c.order_ts,
       CASE WHEN ev.order_key IS NULL THEN 'no_event' WHEN NOT ev.has_lines THEN 'empty' ELSE 'invalid' END AS reason
FROM c LEFT JOIN ev ON ev.order_key = c.order_key
WHERE ev.order_key IS NULL OR NOT ev.has_lines OR c.order_key NOT IN (SELECT order_key FROM vl)
