-- Sales fact: valid lines, one per (product, order) from the latest event, resolved to a current product and an order.
-- needs: _first_load
SELECT product_id, order_key, quantity AS count, price, total_sum, bonus_payment, bonus_grant FROM fct
