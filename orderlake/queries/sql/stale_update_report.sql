SELECT order_id, delivery_id, CAST(updated_at AS TIMESTAMP) AS updated_at,
       previous_delivery_id, previous_updated_at
FROM (
    SELECT order_id, delivery_id, updated_at,
           lag(delivery_id) OVER w AS previous_delivery_id,
           CAST(lag(updated_at) OVER w AS TIMESTAMP) AS previous_updated_at
    FROM applied
    WINDOW w AS (PARTITION BY order_id ORDER BY delivered_at, delivery_id)
)
WHERE previous_updated_at > CAST(updated_at AS TIMESTAMP)
