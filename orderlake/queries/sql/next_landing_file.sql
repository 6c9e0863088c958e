SELECT delivery_id, file_name
FROM landing_files
WHERE file_name LIKE 'orders\_%.csv' ESCAPE '\'
ORDER BY file_name COLLATE "binary", delivered_at DESC, delivery_id DESC
LIMIT 1
