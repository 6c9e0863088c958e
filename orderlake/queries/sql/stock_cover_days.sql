WITH s AS (SELECT * FROM sales_orders WHERE order_date IS NOT NULL),
bounds AS (SELECT max(CAST(order_date AS DATE)) AS d FROM s),
pace AS (
    SELECT product_id, sum(coalesce(quantity, 0)) / 28.0 AS daily_units
    FROM s, bounds
    WHERE CAST(order_date AS DATE) BETWEEN bounds.d - INTERVAL 27 DAY AND bounds.d
    GROUP BY product_id
),
stock AS (SELECT product_id, CAST(sum(quantity_on_hand) AS BIGINT) AS on_hand FROM stock_levels GROUP BY product_id)
SELECT stock.product_id, stock.on_hand, CAST(coalesce(pace.daily_units, 0) AS DOUBLE) AS daily_units,
       CASE WHEN coalesce(pace.daily_units, 0) <> 0 THEN stock.on_hand / pace.daily_units END AS cover_days
FROM stock LEFT JOIN pace USING (product_id)
