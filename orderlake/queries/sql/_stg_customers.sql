SELECT customer_id, trim(first_name, ' ') AS first_name, trim(last_name, ' ') AS last_name,
       lower(trim(email, ' ')) AS email, upper(trim(state, ' ')) AS state,
       trim(membership_tier, ' ') AS membership_tier,
       try_cast(split_part(created_at, ' ', 1) AS DATE) AS customer_created_date
FROM customer_accounts
