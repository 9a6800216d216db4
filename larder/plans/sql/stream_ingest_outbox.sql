-- A streamed outbox, however batched or restarted, ends equal to the outbox.
SELECT id, event_ts, event_type, event_value FROM bonus_outbox
