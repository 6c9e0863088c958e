SELECT CAST(2 - grouping(customer_state) - grouping(category) AS INTEGER) AS rollup_level,
       customer_state, category, count(DISTINCT order_id) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
GROUP BY ROLLUP (customer_state, category)
