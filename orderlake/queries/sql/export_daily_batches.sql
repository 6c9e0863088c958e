SELECT 'orders_' || coalesce(strftime(order_date, '%Y-%m-%d'), 'unknown') || '.csv' AS file_name, count(*) AS row_count
FROM raw_orders GROUP BY 1
