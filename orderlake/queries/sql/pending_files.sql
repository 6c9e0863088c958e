SELECT l.delivery_id, l.file_name, l.delivered_at, g.status AS ledger_status
FROM landing_files l LEFT JOIN load_ledger g USING (file_name)
WHERE g.status IS DISTINCT FROM 'SUCCESS'
