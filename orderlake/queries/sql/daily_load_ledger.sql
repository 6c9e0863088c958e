WITH ranked AS (
    SELECT c.*,
           row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
    FROM checked c
),
first_valid AS (
    SELECT file_name, min(rn) AS fv FROM ranked WHERE failed_check IS NULL GROUP BY file_name
),
outcomes AS (
    SELECT r.file_name, r.row_count,
           CASE WHEN r.file_name IN (SELECT file_name FROM load_ledger WHERE status = 'SUCCESS') THEN 'skipped'
                WHEN f.fv IS NOT NULL AND r.rn > f.fv THEN 'skipped'
                WHEN r.failed_check IS NOT NULL THEN 'failed'
                ELSE 'loaded' END AS outcome
    FROM ranked r LEFT JOIN first_valid f USING (file_name)
),
processed AS (
    SELECT file_name,
           bool_or(outcome = 'loaded') AS loaded,
           max(CASE WHEN outcome = 'loaded' THEN row_count END) AS loaded_rows
    FROM outcomes WHERE outcome <> 'skipped' GROUP BY file_name
)
SELECT g.file_name, g.source_name, g.status, g.row_count, g.error_message IS NULL AS no_error
FROM load_ledger g WHERE g.file_name NOT IN (SELECT file_name FROM processed)
UNION ALL
SELECT p.file_name, 'orders', CASE WHEN p.loaded THEN 'SUCCESS' ELSE 'FAILED' END,
       CASE WHEN p.loaded THEN p.loaded_rows ELSE g.row_count END,
       p.loaded
FROM processed p LEFT JOIN load_ledger g USING (file_name)
