SELECT warehouse, count(*) AS row_count, count(DISTINCT product_id) AS products,
       CAST(sum(quantity_on_hand) AS BIGINT) AS units,
       count(*) FILTER (WHERE quantity_on_hand = 0) AS out_of_stock,
       count(*) FILTER (WHERE quantity_on_hand <> 0 AND quantity_on_hand <= reorder_level) AS low_stock
FROM stg_inventory GROUP BY warehouse
