-- Stretches of consecutive listing runs in which a courier kept the same name.
WITH runs AS (
  SELECT json_extract_string(item, '$._id') AS courier_id, fetched_at, max(json_extract_string(item, '$.name')) AS courier_name
  FROM courier_feed WHERE json_valid(item) AND json_extract_string(item, '$._id') IS NOT NULL GROUP BY 1, 2),
marked AS (
  SELECT *, CASE WHEN lag(fetched_at) OVER w IS NULL OR courier_name IS DISTINCT FROM lag(courier_name) OVER w THEN 1 ELSE 0 END AS st
  FROM runs WINDOW w AS (PARTITION BY courier_id ORDER BY fetched_at)),
s AS (SELECT *, sum(st) OVER (PARTITION BY courier_id ORDER BY fetched_at) AS stretch FROM marked)
SELECT courier_id, any_value(courier_name) AS courier_name, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM s GROUP BY courier_id, stretch
