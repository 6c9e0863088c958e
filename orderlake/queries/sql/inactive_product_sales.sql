SELECT product_id, count(*) AS orders, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM sales_orders
WHERE product_id IN (SELECT product_id FROM catalog_products GROUP BY product_id HAVING bool_and(coalesce(active = false, false)))
GROUP BY product_id
