SELECT * FROM raw_orders
WHERE lower(trim(status, ' ')) IS NOT NULL AND lower(trim(status, ' ')) <> 'cancelled'
