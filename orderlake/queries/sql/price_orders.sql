SELECT o.order_id, o.product_id, p.catalog_price AS catalog_unit_price,
       CAST(round(CAST(o.quantity AS DECIMAL(10,0)) * p.catalog_price * (100 - o.discount_pct) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS priced_total
FROM raw_orders o
JOIN (SELECT product_id, min(product_price) AS catalog_price FROM stg_products
      WHERE product_price IS NOT NULL GROUP BY product_id) p USING (product_id)
