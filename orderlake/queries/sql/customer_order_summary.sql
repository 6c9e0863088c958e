SELECT customer_id,
       count(*) FILTER (WHERE lower(trim(status, ' ')) IS NOT NULL AND lower(trim(status, ' ')) <> 'cancelled') AS orders,
       count(*) FILTER (WHERE lower(trim(status, ' ')) = 'cancelled') AS cancelled,
       CAST(sum(total_amount) FILTER (WHERE lower(trim(status, ' ')) IS NOT NULL AND lower(trim(status, ' ')) <> 'cancelled') AS DECIMAL(18,2)) AS spend,
       min(order_date) AS first_order_at, max(order_date) AS last_order_at
FROM raw_orders WHERE customer_id IS NOT NULL
GROUP BY customer_id
