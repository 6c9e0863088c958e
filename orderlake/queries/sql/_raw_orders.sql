SELECT f.order_id, f.customer_id, f.product_id, f.quantity,
       CAST(f.unit_price AS DECIMAL(12,2)) AS unit_price,
       CAST(f.discount_pct AS DECIMAL(5,2)) AS discount_pct,
       CAST(f.total_amount AS DECIMAL(12,2)) AS total_amount,
       f.status,
       CAST(f.order_date AS TIMESTAMP) AS order_date,
       CAST(f.updated_at AS TIMESTAMP) AS updated_at,
       f.delivery_id
FROM order_feed f JOIN loaded d USING (delivery_id)
QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY d.delivered_at DESC, f.delivery_id DESC) = 1
