-- The outbox copied as it is, one row per id.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
