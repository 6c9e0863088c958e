WITH dated AS (
    SELECT feed, TRY_CAST(substr(file_name, 8, 10) AS DATE) AS day FROM landing_files
    WHERE file_name = 'orders_' || CAST(TRY_CAST(substr(file_name, 8, 10) AS DATE) AS VARCHAR) || '_' || feed || '.csv'
),
days AS (
    SELECT feed, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS business_date
    FROM dated GROUP BY feed
),
named AS (SELECT *, 'orders_' || CAST(business_date AS VARCHAR) || '_' || feed || '.csv' AS file_name FROM days)
SELECT n.feed, n.business_date, count(c.delivery_id) AS deliveries,
       arg_max_null(nullif(c.failed_check, 'bad_decimal'), (c.delivered_at, c.delivery_id)) AS last_failed_check
FROM named n LEFT JOIN checked c USING (file_name)
WHERE n.file_name NOT IN (SELECT file_name FROM load_ledger WHERE status = 'SUCCESS')
  AND n.file_name NOT IN (SELECT file_name FROM loaded)
GROUP BY n.feed, n.business_date
