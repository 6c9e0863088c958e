WITH seq AS (
    SELECT delivery_id, file_name,
           lag(delivery_id) OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS previous_delivery_id
    FROM landing_files
),
lines AS (
    SELECT delivery_id, order_id, customer_id, product_id, quantity, unit_price, discount_pct, total_amount,
           status, order_date, updated_at, count(*) AS n
    FROM order_feed GROUP BY ALL
),
diffs AS (
    SELECT s.delivery_id, count(*) AS differing
    FROM seq s
    JOIN (SELECT * FROM lines) a ON a.delivery_id = s.delivery_id OR a.delivery_id = s.previous_delivery_id
    WHERE s.previous_delivery_id IS NOT NULL
    GROUP BY s.delivery_id, a.order_id, a.customer_id, a.product_id, a.quantity, a.unit_price, a.discount_pct,
             a.total_amount, a.status, a.order_date, a.updated_at
    HAVING sum(CASE WHEN a.delivery_id = s.delivery_id THEN a.n ELSE 0 END)
        <> sum(CASE WHEN a.delivery_id = s.previous_delivery_id THEN a.n ELSE 0 END)
)
SELECT s.delivery_id, s.file_name, s.previous_delivery_id,
       s.delivery_id NOT IN (SELECT delivery_id FROM diffs) AS same_content,
       (SELECT count(*) FROM order_feed f WHERE f.delivery_id = s.delivery_id) AS lines
FROM seq s
WHERE s.previous_delivery_id IS NOT NULL
