SELECT c.delivery_id, c.file_name, c.delivered_at
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
      FROM checked WHERE failed_check IS NULL) c
WHERE c.rn = 1
  AND c.file_name NOT IN (SELECT file_name FROM load_ledger WHERE status = 'SUCCESS')
