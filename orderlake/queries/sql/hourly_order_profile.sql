SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, CAST(hour(order_date) AS INTEGER) AS order_hour,
       count(*) AS orders, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
FROM sales_orders WHERE order_date IS NOT NULL GROUP BY ALL
