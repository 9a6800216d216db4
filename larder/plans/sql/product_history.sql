-- Product versions replayed from every menu: a new row on a name, price or restaurant change, or a restaurant rename.
-- needs: _history
SELECT product_id, restaurant_id, product_name, product_price, active_from, active_to FROM phist
