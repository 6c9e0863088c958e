SELECT order_id, count(*) AS versions,
       list(lower(trim(status, ' ')) ORDER BY delivered_at, delivery_id) AS statuses,
       arg_min(delivery_id, delivered_at) AS first_delivery_id,
       arg_max(delivery_id, delivered_at) AS last_delivery_id
FROM applied
GROUP BY order_id
