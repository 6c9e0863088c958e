SELECT * FROM fact WHERE total_amount < 0
