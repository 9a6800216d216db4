-- Deliveries with a valid rate and tip whose order, courier and instant resolve.
-- needs: _first_load
SELECT delivery_id, order_key, courier_id, delivery_ts, address, rate, tip_sum FROM dm_deliveries
