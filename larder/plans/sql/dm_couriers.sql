-- Courier dimension: the name from the last listing run that showed each courier.
-- columns: natural
-- needs: _first_load
SELECT courier_id, courier_name FROM dm_couriers
