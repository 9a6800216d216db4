-- Streamed delivery items end as the one-shot staging: the item read last per delivery.
-- columns: natural
-- needs: _first_load
SELECT delivery_id AS object_id, delivery_ts FROM stg_deliveries_raw
