SELECT category, CAST(rank_no AS INTEGER) AS rank_no, product_id, revenue
FROM (
    SELECT *, row_number() OVER (PARTITION BY category ORDER BY revenue DESC, product_id) AS rank_no
    FROM (SELECT category, product_id, CAST(sum(total_amount) AS DECIMAL(18,2)) AS revenue
          FROM fact WHERE order_status <> 'cancelled' AND product_id IS NOT NULL AND total_amount IS NOT NULL
          GROUP BY ALL)
)
WHERE rank_no <= 10
