SELECT category, count(DISTINCT order_id) AS orders,
       count(DISTINCT order_id) FILTER (WHERE order_status = 'cancelled') AS cancelled,
       CAST(count(DISTINCT order_id) FILTER (WHERE order_status = 'cancelled') AS DOUBLE) / count(DISTINCT order_id) AS rate
FROM fact WHERE order_status IS NOT NULL
GROUP BY category
