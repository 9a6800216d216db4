-- Values outside accepted ranges; only JSON numbers and readable timestamps are judged.
-- needs: _first_load
dmenu AS (SELECT restaurant_id, e FROM menu_raw),
v AS (
  SELECT 'stg_bonus_events' AS source, CAST(id AS VARCHAR) || '/' || CAST(idx AS VARCHAR) AS record_key, 'product_payments.' || f AS field,
         CASE WHEN f = 'price' THEN 'price_nonnegative' WHEN f = 'quantity' THEN 'quantity_nonnegative' ELSE 'money_nonnegative' END AS rule,
         e, '$.' || f AS p
  FROM event_lines, (VALUES ('price'), ('product_cost'), ('bonus_payment'), ('bonus_grant'), ('quantity')) AS t(f)
  WHERE json_type(e, '$.' || f) IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(e, '$.' || f) AS DOUBLE) < 0
  UNION ALL SELECT 'stg_restaurants', restaurant_id || '/' || json_extract_string(e, '$._id'), 'menu.price', 'price_nonnegative', e, '$.price' FROM dmenu
  WHERE json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(e, '$.price') AS DOUBLE) < 0
  UNION ALL SELECT 'stg_deliveries', delivery_id, 'tip_sum', 'money_nonnegative', item, '$.tip_sum' FROM stg_deliveries_raw
  WHERE json_type(item, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(item, '$.tip_sum') AS DOUBLE) < 0
  UNION ALL SELECT 'stg_deliveries', delivery_id, 'rate', 'rate_0_to_5', item, '$.rate' FROM stg_deliveries_raw
  WHERE json_type(item, '$.rate') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(item, '$.rate') AS DOUBLE) NOT BETWEEN 0 AND 5
  UNION ALL SELECT 'stg_deliveries', delivery_id, 'delivery_ts', 'year_2022_to_2499', item, '$.delivery_ts' FROM stg_deliveries_raw
  WHERE year(delivery_ts) NOT BETWEEN 2022 AND 2499
  UNION ALL SELECT 'stg_orders', order_key, 'date', 'year_2022_to_2499', NULL, NULL FROM orders_decoded
  WHERE order_ts IS NOT NULL AND year(order_ts) NOT BETWEEN 2022 AND 2499)
SELECT DISTINCT source, record_key, field, rule,
       CASE WHEN source = 'stg_orders' THEN (SELECT date_text FROM orders_decoded o WHERE o.order_key = v.record_key)
            WHEN json_type(e, p) = 'VARCHAR' THEN json_extract_string(e, p)
            ELSE CAST(json_extract(e, p) AS VARCHAR) END AS value
FROM v
UNION ALL SELECT 'stg_bonus_ranks', CAST(id AS VARCHAR), 'name', 'name_max_2048', name FROM bonus_ranks WHERE length(name) > 2048
