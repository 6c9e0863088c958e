WITH cut AS (
    SELECT coalesce(max(updated_at) - INTERVAL 2 DAY, TIMESTAMP '1900-01-01 00:00:00') AS cutoff FROM prior_fact
),
fresh AS (
    SELECT fact.* FROM fact, cut WHERE fact.updated_at >= cut.cutoff
)
SELECT * FROM prior_fact WHERE order_id NOT IN (SELECT order_id FROM fresh)
UNION ALL
SELECT * FROM fresh
