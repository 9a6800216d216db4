-- Bonus granted, spent and running balance per loyalty user and day; resent transactions count once.
-- needs: _first_load
tx AS (
  SELECT id, event_ts, json_extract_string(event_value, '$.order_id') AS order_key,
         TRY_CAST(json_extract_string(event_value, '$.user_id') AS BIGINT) AS user_id
  FROM bonus_outbox WHERE event_type = 'bonus_transaction' AND json_valid(event_value)),
chosen_tx AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(order_key, '#' || CAST(id AS VARCHAR)) ORDER BY event_ts DESC, id DESC) AS rn FROM tx)
  WHERE rn = 1 AND user_id IS NOT NULL),
ev AS (SELECT id, sum(bonus_grant) AS g, sum(bonus_payment) AS s FROM valid_lines GROUP BY id),
daily AS (
  SELECT c.user_id, CAST(c.event_ts AS DATE) AS day, sum(coalesce(ev.g, 0)) AS granted, sum(coalesce(ev.s, 0)) AS spent
  FROM chosen_tx c LEFT JOIN ev ON ev.id = c.id GROUP BY ALL)
SELECT user_id, day, CAST(granted AS DECIMAL(24,2)) AS granted, CAST(spent AS DECIMAL(24,2)) AS spent,
       CAST(sum(granted - spent) OVER (PARTITION BY user_id ORDER BY day) AS DECIMAL(24,2)) AS balance
FROM daily
