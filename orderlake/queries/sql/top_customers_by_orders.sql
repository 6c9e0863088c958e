SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, customer_id) AS INTEGER) AS rank_no, customer_id,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM sales_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id
ORDER BY orders DESC, customer_id
LIMIT 20
