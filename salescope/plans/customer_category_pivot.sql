WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
)
SELECT customer_id,
       CAST(coalesce(sum(CASE WHEN category = 'Electronics' THEN revenue_cents END), 0) AS DOUBLE) / 100.0::DOUBLE AS Electronics,
       CAST(coalesce(sum(CASE WHEN category = 'Clothing' THEN revenue_cents END), 0) AS DOUBLE) / 100.0::DOUBLE AS Clothing,
       CAST(coalesce(sum(CASE WHEN category = 'Home' THEN revenue_cents END), 0) AS DOUBLE) / 100.0::DOUBLE AS Home,
       CAST(coalesce(sum(CASE WHEN category = 'Sports' THEN revenue_cents END), 0) AS DOUBLE) / 100.0::DOUBLE AS Sports,
       CAST(coalesce(sum(CASE WHEN category = 'Books' THEN revenue_cents END), 0) AS DOUBLE) / 100.0::DOUBLE AS Books
FROM lines
GROUP BY customer_id
