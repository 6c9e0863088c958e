WITH counts AS (
    SELECT 'unique:stg_orders.order_id' AS node,
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'not_null:stg_orders.order_id', (SELECT count(*) FROM stg_orders WHERE order_id IS NULL)
    UNION ALL SELECT 'not_null:stg_orders.customer_id', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'not_null:stg_orders.product_id', (SELECT count(*) FROM stg_orders WHERE product_id IS NULL)
    UNION ALL SELECT 'not_null:stg_orders.quantity', (SELECT count(*) FROM stg_orders WHERE quantity IS NULL)
    UNION ALL SELECT 'accepted:stg_orders.order_status',
           (SELECT count(DISTINCT order_status) FROM stg_orders
            WHERE order_status IS NOT NULL AND order_status NOT IN ('completed', 'shipped', 'processing', 'cancelled'))
    UNION ALL SELECT 'unique:stg_customers.customer_id',
           (SELECT count(*) FROM (SELECT customer_id FROM stg_customers WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null:stg_customers.customer_id', (SELECT count(*) FROM stg_customers WHERE customer_id IS NULL)
    UNION ALL SELECT 'not_null:stg_customers.email', (SELECT count(*) FROM stg_customers WHERE email IS NULL)
    UNION ALL SELECT 'unique:stg_products.product_id',
           (SELECT count(*) FROM (SELECT product_id FROM stg_products WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'not_null:stg_products.product_id', (SELECT count(*) FROM stg_products WHERE product_id IS NULL)
    UNION ALL SELECT 'not_null:stg_inventory.product_id', (SELECT count(*) FROM stg_inventory WHERE product_id IS NULL)
    UNION ALL SELECT 'not_null:stg_inventory.warehouse', (SELECT count(*) FROM stg_inventory WHERE warehouse IS NULL)
    UNION ALL SELECT 'negative_amount:fct_orders.total_amount', (SELECT count(*) FROM fact WHERE total_amount < 0)
),
bad AS (
    SELECT split_part(split_part(node, ':', 2), '.', 1) AS model FROM counts WHERE failures > 0
),
built AS (
    SELECT m AS model,
           CASE m
             WHEN 'dim_customers' THEN 'stg_customers' NOT IN (SELECT model FROM bad)
             WHEN 'dim_products' THEN 'stg_products' NOT IN (SELECT model FROM bad)
             WHEN 'fct_orders' THEN NOT EXISTS (SELECT 1 FROM bad WHERE model IN ('stg_orders', 'stg_customers', 'stg_products'))
             WHEN 'mart_daily_sales' THEN NOT EXISTS (SELECT 1 FROM bad WHERE model IN ('stg_orders', 'stg_customers', 'stg_products', 'fct_orders'))
             WHEN 'mart_inventory_health' THEN NOT EXISTS (SELECT 1 FROM bad WHERE model IN ('stg_inventory', 'stg_products'))
             ELSE true END AS ok
    FROM (VALUES ('stg_orders'), ('stg_customers'), ('stg_products'), ('stg_inventory'), ('dim_customers'),
                 ('dim_products'), ('fct_orders'), ('mart_daily_sales'), ('mart_inventory_health')) v(m)
)
SELECT model AS node, CASE WHEN ok THEN 'built' ELSE 'skipped' END AS outcome, CAST(NULL AS BIGINT) AS failures
FROM built
UNION ALL
SELECT c.node,
       CASE WHEN NOT b.ok THEN 'skipped' WHEN c.failures = 0 THEN 'pass' ELSE 'fail' END,
       CASE WHEN b.ok THEN c.failures END
FROM counts c JOIN built b ON b.model = split_part(split_part(c.node, ':', 2), '.', 1)
