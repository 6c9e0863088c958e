SELECT l.delivery_id, l.file_name, l.feed, l.delivered_at,
       coalesce(s.row_count, 0) AS row_count,
       coalesce(s.distinct_orders, 0) AS distinct_orders,
       coalesce(s.null_keys, 0) AS null_keys,
       list_filter(['order_id', 'customer_id', 'product_id', 'quantity', 'unit_price', 'discount_pct',
                    'total_amount', 'status', 'order_date', 'updated_at'],
                   lambda c: NOT list_contains(string_split(l.header_line, ','), c)) AS missing,
       s.keyed_rows, s.bad_ts, s.bad_num
FROM landing_files l
LEFT JOIN (
    SELECT delivery_id,
           count(*) AS row_count,
           count(DISTINCT order_id) AS distinct_orders,
           count(order_id) AS keyed_rows,
           count(*) FILTER (WHERE order_id IS NULL) AS null_keys,
           bool_or((order_date IS NOT NULL AND (NOT regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR try_cast(order_date AS TIMESTAMP) IS NULL))
                OR (updated_at IS NOT NULL AND (NOT regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?') OR try_cast(updated_at AS TIMESTAMP) IS NULL))) AS bad_ts,
           bool_or((unit_price IS NOT NULL AND try_cast(unit_price AS DECIMAL(12,2)) IS NULL)
                OR (total_amount IS NOT NULL AND try_cast(total_amount AS DECIMAL(12,2)) IS NULL)
                OR (discount_pct IS NOT NULL AND try_cast(discount_pct AS DECIMAL(5,2)) IS NULL)) AS bad_num
    FROM order_feed GROUP BY delivery_id
) s USING (delivery_id)
