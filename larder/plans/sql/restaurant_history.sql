-- Restaurant versions replayed in update order: a new row whenever the name changes.
-- needs: _history
SELECT restaurant_id, restaurant_name, active_from, active_to FROM rhist
