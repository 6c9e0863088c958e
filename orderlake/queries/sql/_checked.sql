SELECT v.*,
       CASE WHEN row_count = 0 THEN 'empty'
            WHEN len(missing) > 0 THEN 'missing_columns'
            WHEN null_keys > 0 THEN 'null_key'
            WHEN keyed_rows > distinct_orders THEN 'duplicate_key'
            WHEN bad_ts THEN 'bad_timestamp'
            WHEN bad_num THEN 'bad_decimal'
       END AS failed_check
FROM verdicts v
