-- Malformed JSON bodies and values that cannot be read as their declared JSON types.
WITH lines AS (
  SELECT o.id, CAST(e.key AS INTEGER) AS idx, e.value AS e
  FROM (SELECT * FROM bonus_outbox WHERE json_valid(event_value)) o, json_each(o.event_value, '$.product_payments') e
  WHERE json_type(o.event_value, '$.product_payments') = 'ARRAY'),
menu AS (
  SELECT r.object_id, e.value AS e FROM (SELECT * FROM restaurant_docs WHERE json_valid(payload)) r, json_each(r.payload, '$.menu') e
  WHERE json_type(r.payload, '$.menu') = 'ARRAY'),
d AS (SELECT item AS e FROM delivery_feed WHERE json_valid(item)),
bad AS (
  SELECT 'bonus_outbox' AS source, CAST(id AS VARCHAR) AS record_key, 'body' AS field, NULL AS e, NULL AS p FROM bonus_outbox WHERE NOT json_valid(event_value)
  UNION ALL SELECT 'bonus_outbox', CAST(id AS VARCHAR) || '/' || CAST(idx AS VARCHAR), 'product_payments.quantity', e, '$.quantity' FROM lines
  WHERE coalesce(json_type(e, '$.quantity'), '') NOT IN ('UBIGINT', 'BIGINT')
  UNION ALL SELECT 'bonus_outbox', CAST(id AS VARCHAR) || '/' || CAST(idx AS VARCHAR), 'product_payments.' || f, e, '$.' || f FROM lines,
    (VALUES ('price'), ('product_cost'), ('bonus_payment'), ('bonus_grant')) AS t(f)
  WHERE coalesce(json_type(e, '$.' || f), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  UNION ALL SELECT 'restaurant_docs', object_id || '/' || json_extract_string(e, '$._id'), 'menu.price', e, '$.price' FROM menu
  WHERE coalesce(json_type(e, '$.price'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  UNION ALL SELECT 'delivery_feed', json_extract_string(e, '$.delivery_id'), 'rate', e, '$.rate' FROM d
  WHERE json_type(e, '$.rate') NOT IN ('UBIGINT', 'BIGINT', 'NULL')
  UNION ALL SELECT 'delivery_feed', json_extract_string(e, '$.delivery_id'), 'tip_sum', e, '$.tip_sum' FROM d
  WHERE coalesce(json_type(e, '$.tip_sum'), '') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')
  UNION ALL SELECT 'delivery_feed', json_extract_string(e, '$.delivery_id'), 'delivery_ts', e, '$.delivery_ts' FROM d
  WHERE json_type(e, '$.delivery_ts') = 'VARCHAR' AND TRY_CAST(json_extract_string(e, '$.delivery_ts') AS TIMESTAMP) IS NULL)
SELECT DISTINCT source, record_key, field,
       CASE WHEN p IS NULL THEN NULL
            WHEN json_type(e, p) = 'VARCHAR' THEN json_extract_string(e, p)
            ELSE CAST(json_extract(e, p) AS VARCHAR) END AS value
FROM bad
