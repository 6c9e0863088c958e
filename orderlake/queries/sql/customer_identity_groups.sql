WITH RECURSIVE emails AS (
    SELECT DISTINCT customer_id, lower(trim(email, ' ')) AS email FROM customer_accounts
),
links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM emails a JOIN emails b ON a.email = b.email AND a.email <> ''
),
reach AS (
    SELECT DISTINCT customer_id AS a, customer_id AS b FROM emails
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a
)
SELECT r.a AS customer_id, min(r.b) AS identity_id, count(DISTINCT r.b) AS identity_customers,
       count(DISTINCT nullif(e.email, '')) AS identity_emails
FROM reach r JOIN emails e ON e.customer_id = r.b GROUP BY r.a
