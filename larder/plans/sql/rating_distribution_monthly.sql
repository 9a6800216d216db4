-- Ratings 0 to 5 and invalid ones per courier and delivery month.
-- needs: _first_load
d AS (
  SELECT json_extract_string(item, '$.courier_id') AS courier_id, delivery_ts,
         CASE WHEN json_type(item, '$.rate') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract_string(item, '$.rate') AS BIGINT) BETWEEN 0 AND 5
              THEN CAST(json_extract_string(item, '$.rate') AS BIGINT) END AS r
  FROM stg_deliveries_raw)
SELECT courier_id, CAST(year(delivery_ts) AS INTEGER) AS delivery_year, CAST(month(delivery_ts) AS INTEGER) AS delivery_month,
       count(*) FILTER (WHERE r = 0) AS r0, count(*) FILTER (WHERE r = 1) AS r1, count(*) FILTER (WHERE r = 2) AS r2,
       count(*) FILTER (WHERE r = 3) AS r3, count(*) FILTER (WHERE r = 4) AS r4, count(*) FILTER (WHERE r = 5) AS r5,
       count(*) FILTER (WHERE r IS NULL) AS invalid
FROM d GROUP BY ALL
