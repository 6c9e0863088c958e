WITH early AS (
    SELECT * FROM checked WHERE delivered_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
),
early_loaded AS (
    SELECT c.delivery_id, c.delivered_at
    FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
          FROM early WHERE failed_check IS NULL) c
    WHERE c.rn = 1 AND c.file_name NOT IN (SELECT file_name FROM load_ledger WHERE status = 'SUCCESS')
),
early_raw AS (
    SELECT f.order_id, f.customer_id, f.product_id, f.quantity,
           CAST(f.unit_price AS DECIMAL(12,2)) AS unit_price,
           CAST(f.discount_pct AS DECIMAL(5,2)) AS discount_pct,
           CAST(f.total_amount AS DECIMAL(12,2)) AS total_amount,
           lower(trim(f.status, ' ')) AS order_status,
           CAST(f.order_date AS TIMESTAMP) AS order_date, CAST(f.updated_at AS TIMESTAMP) AS updated_at
    FROM order_feed f JOIN early_loaded d USING (delivery_id)
    QUALIFY row_number() OVER (PARTITION BY f.order_id ORDER BY d.delivered_at DESC, f.delivery_id DESC) = 1
)
SELECT o.*, c.state AS customer_state, c.membership_tier, p.product_name, p.category
FROM early_raw o
LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
LEFT JOIN stg_products p ON o.product_id = p.product_id
