-- Sold lines priced with the catalogue version valid at the order's time.
-- needs: _first_load, _history
SELECT l.order_key, l.product_id, o.order_ts, l.quantity, l.price AS charged_price, p.product_price AS catalogue_price,
       CAST(l.price - p.product_price AS DECIMAL(15,2)) AS price_gap
FROM chosen_lines l
LEFT JOIN orders_decoded o ON o.order_key = l.order_key
LEFT JOIN phist p ON p.product_id = l.product_id AND p.active_from <= o.order_ts AND o.order_ts <= p.active_to
