-- Hourly deliveries and exact tips per courier over the latest item of each delivery.
-- needs: _first_load
SELECT json_extract_string(item, '$.courier_id') AS courier_id, date_trunc('hour', delivery_ts) AS hour_start, count(*) AS deliveries,
       CAST(coalesce(sum(CASE WHEN json_type(item, '$.tip_sum') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                              THEN CAST(json_extract_string(item, '$.tip_sum') AS DECIMAL(14,2)) END), 0) AS DECIMAL(24,2)) AS tips
FROM stg_deliveries_raw GROUP BY 1, 2
