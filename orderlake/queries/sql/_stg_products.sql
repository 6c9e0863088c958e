SELECT product_id, trim(product_name, ' ') AS product_name, trim(category, ' ') AS category,
       CAST(round(CAST(price AS DECIMAL(18,3)), 2) AS DECIMAL(12,2)) AS product_price,
       active AS is_active
FROM catalog_products
