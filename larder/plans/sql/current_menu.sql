-- Open product versions with the open name of their restaurant.
-- needs: _history
SELECT p.product_id, p.restaurant_id, r.restaurant_name, p.product_name, p.product_price, p.active_from
FROM phist p LEFT JOIN (SELECT * FROM rhist WHERE active_to = TIMESTAMP '2099-12-31 00:00:00') r ON r.restaurant_id = p.restaurant_id
WHERE p.active_to = TIMESTAMP '2099-12-31 00:00:00'
