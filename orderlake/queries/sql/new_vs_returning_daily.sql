WITH d AS (
    SELECT DISTINCT customer_id, CAST(order_date AS DATE) AS sales_date
    FROM sales_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
),
f AS (SELECT customer_id, min(sales_date) AS first_day FROM d GROUP BY customer_id)
SELECT sales_date, count(*) FILTER (WHERE sales_date = first_day) AS new_customers,
       count(*) FILTER (WHERE sales_date > first_day) AS returning_customers
FROM d JOIN f USING (customer_id) GROUP BY sales_date
