SELECT order_status, count(*) AS occurrences
FROM stg_orders
WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled')
GROUP BY order_status
