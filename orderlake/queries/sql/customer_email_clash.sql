SELECT lower(trim(email, ' ')) AS email, count(DISTINCT customer_id) AS customers, min(customer_id) AS first_customer_id
FROM customer_accounts WHERE email IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT customer_id) >= 2
