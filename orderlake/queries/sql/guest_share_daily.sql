SELECT sales_date, revenue, guest_revenue,
       CASE WHEN revenue <> 0 THEN CAST(guest_revenue AS DOUBLE) / CAST(revenue AS DOUBLE) END AS guest_share
FROM (
    SELECT CAST(order_date AS DATE) AS sales_date,
           CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
           CAST(coalesce(sum(total_amount) FILTER (WHERE customer_id = 1), 0) AS DECIMAL(18,2)) AS guest_revenue
    FROM sales_orders WHERE order_date IS NOT NULL GROUP BY 1
)
WHERE revenue IS NOT NULL
