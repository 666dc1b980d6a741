WITH RECURSIVE accounts AS (
    SELECT customer_id, lower(trim(name, ' ')) AS name, lower(trim(email, ' ')) AS email, signup_day
    FROM dated_customers
    WHERE customer_id IS NOT NULL
),
links (customer_id, other_id) AS (
    SELECT a.customer_id, b.customer_id
    FROM accounts AS a JOIN accounts AS b USING (email)
    WHERE email <> '' AND NOT ends_with(email, '.invalid')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM accounts AS a JOIN accounts AS b USING (name, signup_day)
    WHERE name <> ''
),
reachable (customer_id, other_id) AS (
    SELECT customer_id, customer_id FROM accounts
    UNION
    SELECT reachable.customer_id, links.other_id
    FROM reachable JOIN links ON links.customer_id = reachable.other_id
)
SELECT customer_id, min(other_id) AS master_id, count(DISTINCT other_id) AS cluster_size
FROM reachable
GROUP BY customer_id
