-- Outbox rows whose event time is behind the greatest event time of earlier arrivals.
WITH m AS (SELECT id, event_ts, max(event_ts) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark FROM bonus_outbox)
SELECT id, event_ts, mark, epoch_us(mark) - epoch_us(event_ts) AS lag_us FROM m WHERE event_ts < mark
