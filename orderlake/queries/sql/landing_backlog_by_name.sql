WITH by_name AS (
    SELECT order_id, customer_id, product_id, quantity,
           CAST(unit_price AS DECIMAL(12,2)) AS unit_price,
           CAST(discount_pct AS DECIMAL(5,2)) AS discount_pct,
           CAST(total_amount AS DECIMAL(12,2)) AS total_amount,
           status, CAST(order_date AS TIMESTAMP) AS order_date, CAST(updated_at AS TIMESTAMP) AS updated_at,
           delivery_id
    FROM applied
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY file_name DESC, delivered_at DESC, delivery_id DESC) = 1
)
SELECT n.*,
       (r.order_id IS NULL
        OR n.customer_id IS DISTINCT FROM r.customer_id OR n.product_id IS DISTINCT FROM r.product_id
        OR n.quantity IS DISTINCT FROM r.quantity OR n.unit_price IS DISTINCT FROM r.unit_price
        OR n.discount_pct IS DISTINCT FROM r.discount_pct OR n.total_amount IS DISTINCT FROM r.total_amount
        OR n.status IS DISTINCT FROM r.status OR n.order_date IS DISTINCT FROM r.order_date
        OR n.updated_at IS DISTINCT FROM r.updated_at OR n.delivery_id IS DISTINCT FROM r.delivery_id) AS differs_from_arrival
FROM by_name n LEFT JOIN raw_orders r USING (order_id)
