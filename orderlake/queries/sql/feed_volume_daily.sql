SELECT l.feed, CAST(timezone('UTC', l.delivered_at) AS DATE) AS arrival_date,
       count(*) AS deliveries,
       sum(c.row_count) AS lines,
       count(*) FILTER (WHERE nullif(c.failed_check, 'bad_decimal') IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE l.rn > 1) AS resent
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY delivered_at, delivery_id) AS rn
      FROM landing_files) l
JOIN checked c USING (delivery_id)
GROUP BY ALL
