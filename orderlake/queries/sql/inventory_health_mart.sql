SELECT i.product_id, p.product_name, p.category, i.warehouse, i.quantity_on_hand, i.reorder_level,
       CASE WHEN i.quantity_on_hand = 0 THEN 'OUT_OF_STOCK'
            WHEN i.quantity_on_hand <= i.reorder_level THEN 'LOW_STOCK'
            ELSE 'HEALTHY' END AS inventory_status
FROM stg_inventory i LEFT JOIN stg_products p ON i.product_id = p.product_id
