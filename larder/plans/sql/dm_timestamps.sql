-- Time dimension: distinct order and delivery instants in accepted years, with calendar parts.
-- columns: natural
-- needs: _first_load
SELECT ts, CAST(year(ts) AS SMALLINT) AS year, CAST(month(ts) AS SMALLINT) AS month, CAST(day(ts) AS SMALLINT) AS day,
       strftime(ts, '%H:%M:%S.%f') AS time, CAST(ts AS DATE) AS date
FROM dm_timestamps
