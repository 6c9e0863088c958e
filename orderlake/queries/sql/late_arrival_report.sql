SELECT CAST(CAST(timezone('UTC', delivered_at) AS DATE) - CAST(CAST(order_date AS TIMESTAMP) AS DATE) AS INTEGER) AS lag_days,
       count(*) AS orders
FROM (
    SELECT f.order_id, f.order_date, c.delivered_at
    FROM order_feed f JOIN checked c USING (delivery_id)
    WHERE nullif(c.failed_check, 'bad_decimal') IS NULL
    QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY c.delivered_at, c.delivery_id) = 1
)
WHERE order_date IS NOT NULL
GROUP BY 1
