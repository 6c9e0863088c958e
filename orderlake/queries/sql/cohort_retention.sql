WITH sales AS (
    SELECT customer_id, total_amount, CAST(date_trunc('month', order_date) AS DATE) AS m,
           CAST(date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS DATE) AS cohort_month
    FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
)
SELECT s.cohort_month, datediff('month', s.cohort_month, s.m) AS months_since,
       (SELECT count(DISTINCT c.customer_id) FROM sales c WHERE c.cohort_month = s.cohort_month) AS cohort_size,
       count(DISTINCT s.customer_id) AS customers, sum(s.total_amount) AS revenue
FROM sales s GROUP BY s.cohort_month, s.m
