SELECT product_id, trim(warehouse, ' ') AS warehouse, quantity_on_hand, reorder_level,
       CAST(last_updated AS TIMESTAMP) AS last_updated
FROM stock_levels
