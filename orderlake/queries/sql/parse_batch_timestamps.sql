SELECT delivery_id, order_id, CAST(order_date AS TIMESTAMP) AS order_date, CAST(updated_at AS TIMESTAMP) AS updated_at
FROM order_feed
WHERE delivery_id NOT IN (
    SELECT delivery_id FROM order_feed
    WHERE (order_date IS NOT NULL AND (NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR try_cast(order_date AS TIMESTAMP) IS NULL))
       OR (updated_at IS NOT NULL AND (NOT regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR try_cast(updated_at AS TIMESTAMP) IS NULL)))
