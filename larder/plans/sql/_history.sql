rversions AS (
  SELECT object_id AS restaurant_id, update_ts, payload, json_extract_string(payload, '$.name') AS restaurant_name FROM (
    SELECT *, row_number() OVER (PARTITION BY object_id, update_ts ORDER BY exported_at DESC, payload DESC) AS rn FROM restaurant_docs)
  WHERE rn = 1 AND coalesce(json_type(payload, '$.name'), 'NULL') <> 'NULL'),
rnamed AS (
  SELECT *, lag(restaurant_name) OVER (PARTITION BY restaurant_id ORDER BY update_ts) AS prev_name FROM rversions),
ropened AS (
  SELECT restaurant_id, restaurant_name, update_ts AS active_from FROM rnamed WHERE prev_name IS NULL OR prev_name <> restaurant_name),
rhist AS (
  SELECT *, coalesce(lead(active_from) OVER (PARTITION BY restaurant_id ORDER BY active_from) - INTERVAL 1 MICROSECOND,
                     TIMESTAMP '2099-12-31 00:00:00') AS active_to FROM ropened),
pentries AS (
  SELECT n.restaurant_id, n.update_ts, (n.prev_name IS NULL OR n.prev_name <> n.restaurant_name) AS reopened, e.value AS e
  FROM rnamed n, json_each(n.payload, '$.menu') e WHERE json_type(n.payload, '$.menu') = 'ARRAY'),
pvalid AS (
  SELECT restaurant_id, update_ts, reopened, json_extract_string(e, '$._id') AS product_id, json_extract_string(e, '$.name') AS product_name,
         CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) AS product_price
  FROM pentries
  WHERE json_type(e, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND CAST(json_extract_string(e, '$.price') AS DECIMAL(14,2)) >= 0),
ppres AS (
  SELECT restaurant_id, update_ts, product_id, any_value(product_name) AS product_name, any_value(product_price) AS product_price,
         bool_or(reopened) AS reopened
  FROM pvalid WHERE product_id IS NOT NULL GROUP BY restaurant_id, update_ts, product_id
  HAVING count(DISTINCT (product_name, product_price)) = 1
  QUALIFY row_number() OVER (PARTITION BY product_id, update_ts ORDER BY restaurant_id DESC) = 1),
pchg AS (
  SELECT *, (lag(update_ts) OVER w IS NULL OR reopened
             OR product_name IS DISTINCT FROM lag(product_name) OVER w
             OR product_price IS DISTINCT FROM lag(product_price) OVER w
             OR restaurant_id IS DISTINCT FROM lag(restaurant_id) OVER w) AS opens
  FROM ppres WINDOW w AS (PARTITION BY product_id ORDER BY update_ts, restaurant_id)),
popened AS (
  SELECT product_id, restaurant_id, product_name, product_price, update_ts AS active_from FROM pchg WHERE opens),
phist AS (
  SELECT *, coalesce(lead(active_from) OVER (PARTITION BY product_id ORDER BY active_from) - INTERVAL 1 MICROSECOND,
                     TIMESTAMP '2099-12-31 00:00:00') AS active_to FROM popened),
