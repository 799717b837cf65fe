WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, nullif(lower(trim(name, ' ')), '') AS name, nullif(lower(trim(email, ' ')), '') AS email,
           nullif(city, '') AS city, nullif(country, '') AS country, age
    FROM shoppers
),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM accounts a JOIN accounts b ON a.email = b.email
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a
    JOIN accounts b ON a.city = b.city AND a.country = b.country AND a.age = b.age AND levenshtein(a.name, b.name) <= 1
),
reached AS (
    SELECT customer_id, customer_id AS other FROM accounts
    UNION
    SELECT r.customer_id, l.b FROM reached r JOIN links l ON l.a = r.other
)
SELECT customer_id, min(other) AS person_id, count(*) AS account_count
FROM reached
GROUP BY customer_id
