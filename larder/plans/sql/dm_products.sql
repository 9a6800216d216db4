-- Product dimension on a first load: valid, unambiguous menu entries of named restaurants.
-- columns: natural
-- needs: _first_load
SELECT restaurant_id, product_id, product_name, product_price, active_from, active_to FROM dm_products
