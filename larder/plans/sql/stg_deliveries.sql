-- One staged delivery per id: the item read last, with its delivery time at full precision.
-- columns: natural
-- needs: _first_load
SELECT delivery_id AS object_id, delivery_ts FROM stg_deliveries_raw
