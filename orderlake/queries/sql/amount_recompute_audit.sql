SELECT order_id, total_amount, expected_total, CAST(total_amount - expected_total AS DECIMAL(18,2)) AS difference
FROM (
    SELECT order_id, total_amount,
           CAST(round(CAST(quantity AS DECIMAL(10,0)) * unit_price * (100 - discount_pct) * CAST(0.01 AS DECIMAL(3,2)), 2) AS DECIMAL(18,2)) AS expected_total
    FROM raw_orders
)
WHERE expected_total IS NOT NULL AND (total_amount IS NULL OR total_amount <> expected_total)
