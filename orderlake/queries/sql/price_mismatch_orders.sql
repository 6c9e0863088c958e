SELECT o.order_id, o.product_id, o.unit_price, p.catalog_price
FROM raw_orders o
JOIN (SELECT product_id, min(product_price) AS catalog_price FROM stg_products GROUP BY product_id) p USING (product_id)
WHERE o.unit_price IS NULL
   OR NOT EXISTS (SELECT 1 FROM stg_products s WHERE s.product_id = o.product_id AND s.product_price = o.unit_price)
