-- Restaurant names valid at 2024-02-01 00:00:00.
-- needs: _history
SELECT restaurant_id, restaurant_name, active_from FROM rhist
WHERE active_from <= TIMESTAMP '2024-02-01 00:00:00' AND TIMESTAMP '2024-02-01 00:00:00' <= active_to
