SELECT 'stg_orders' AS model, 'order_id' AS column_name, order_id AS row_key FROM stg_orders WHERE order_id IS NULL
UNION ALL SELECT 'stg_orders', 'customer_id', order_id FROM stg_orders WHERE customer_id IS NULL
UNION ALL SELECT 'stg_orders', 'product_id', order_id FROM stg_orders WHERE product_id IS NULL
UNION ALL SELECT 'stg_orders', 'quantity', order_id FROM stg_orders WHERE quantity IS NULL
UNION ALL SELECT 'stg_customers', 'customer_id', customer_id FROM stg_customers WHERE customer_id IS NULL
UNION ALL SELECT 'stg_customers', 'email', customer_id FROM stg_customers WHERE email IS NULL
UNION ALL SELECT 'stg_products', 'product_id', product_id FROM stg_products WHERE product_id IS NULL
UNION ALL SELECT 'stg_inventory', 'product_id', product_id FROM stg_inventory WHERE product_id IS NULL
UNION ALL SELECT 'stg_inventory', 'warehouse', product_id FROM stg_inventory WHERE warehouse IS NULL
