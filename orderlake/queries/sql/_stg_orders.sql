SELECT order_id, customer_id, product_id, quantity, unit_price, discount_pct, total_amount,
       lower(trim(status, ' ')) AS order_status, order_date, updated_at
FROM raw_orders
