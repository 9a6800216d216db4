-- Latest exported version per document: greatest update_ts, then latest export, then greatest payload.
-- columns: natural
-- needs: _first_load
SELECT object_id, update_ts FROM stg_orders_raw
