SELECT delivery_id, row_count, distinct_orders, null_keys FROM checked
