-- Restaurant dimension on a first load: one open version per named restaurant.
-- columns: natural
-- needs: _first_load
SELECT restaurant_id, restaurant_name, active_from, active_to FROM dm_restaurants
