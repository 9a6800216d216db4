-- Catalogue-priced against charged totals over the settlement's fact rows.
-- needs: _first_load
SELECT o.restaurant_id, CAST(o.order_ts AS DATE) AS settlement_date,
       CAST(sum(p.product_price * f.quantity) AS DECIMAL(24,2)) AS catalogue_total,
       CAST(sum(f.total_sum) AS DECIMAL(24,2)) AS charged_total,
       CAST(sum(p.product_price * f.quantity) - sum(f.total_sum) AS DECIMAL(24,2)) AS difference
FROM fct f JOIN dm_products p ON p.product_id = f.product_id JOIN dm_orders o ON o.order_key = f.order_key
JOIN dm_restaurants r ON r.restaurant_id = o.restaurant_id
WHERE upper(o.order_status) = 'CLOSED'
GROUP BY ALL
