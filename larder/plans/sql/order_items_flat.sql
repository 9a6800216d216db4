-- One row per ordered dish of each order's latest version, with exact line totals.
-- needs: _first_load
i AS (
  SELECT o.object_id AS order_key, CAST(e.key AS INTEGER) AS item_index, e.value AS e
  FROM stg_orders_raw o, json_each(o.payload, '$.order_items') e WHERE json_type(o.payload, '$.order_items') = 'ARRAY'),
t AS (
  SELECT order_key, item_index, json_extract_string(e, '$.id') AS product_id, json_extract_string(e, '$.name') AS product_name,
         CASE WHEN json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) END AS price,
         CASE WHEN json_type(e, '$.quantity') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(e, '$.quantity') AS INTEGER) END AS quantity
  FROM i)
SELECT *, CAST(price * quantity AS DECIMAL(24,2)) AS line_total FROM t
