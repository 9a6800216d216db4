-- Staged couriers: the stamp is the first run of the final unbroken stretch with the courier's final content.
-- columns: natural
WITH runs AS (
  SELECT json_extract_string(item, '$._id') AS object_id, fetched_at, max(json_extract_string(item, '$.name')) AS content
  FROM courier_feed WHERE json_valid(item) AND json_extract_string(item, '$._id') IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT *, lag(content) OVER (PARTITION BY object_id ORDER BY fetched_at) AS prev FROM runs)
SELECT object_id, max(fetched_at) FILTER (WHERE prev IS NULL OR prev IS DISTINCT FROM content) AS processed_ts
FROM m GROUP BY object_id
