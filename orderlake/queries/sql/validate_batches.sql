SELECT delivery_id, file_name, row_count, nullif(failed_check, 'bad_decimal') AS failed_check, missing FROM checked
