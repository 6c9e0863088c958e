SELECT CAST(order_date AS DATE) AS sales_date, category, customer_state,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT customer_id) AS unique_customers,
       CAST(sum(quantity) AS BIGINT) AS units_sold,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue,
       CASE WHEN count(total_amount) > 0 THEN CAST(
            CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount * 100) AS HUGEINT)) + count(total_amount))
                                            // (2 * count(total_amount))) AS DECIMAL(38,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(18,2)) END AS average_order_value
FROM fact
WHERE order_status IS NOT NULL AND order_status <> 'cancelled'
GROUP BY ALL
