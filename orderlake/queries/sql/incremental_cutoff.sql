SELECT coalesce(max(updated_at) - INTERVAL 2 DAY, TIMESTAMP '1900-01-01 00:00:00') AS cutoff FROM prior_fact
