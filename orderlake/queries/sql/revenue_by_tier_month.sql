SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, membership_tier,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM fact WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
GROUP BY ALL
