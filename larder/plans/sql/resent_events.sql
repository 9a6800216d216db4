-- Orders whose loyalty transaction was sent more than once.
SELECT json_extract_string(event_value, '$.order_id') AS order_id, count(*) AS events, min(id) AS first_id, max(id) AS last_id,
       min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM bonus_outbox
WHERE event_type = 'bonus_transaction' AND json_valid(event_value) AND json_extract_string(event_value, '$.order_id') IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
