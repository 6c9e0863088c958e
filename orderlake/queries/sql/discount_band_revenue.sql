SELECT discount_pct, count(*) AS orders,
       CAST(sum(quantity * unit_price) AS DECIMAL(22,2)) AS gross,
       CAST(sum(total_amount) AS DECIMAL(18,2)) AS net
FROM sales_orders GROUP BY discount_pct
