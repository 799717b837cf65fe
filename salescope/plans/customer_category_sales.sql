WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
)
SELECT customer_id, category,
       CAST(sum(revenue_cents) AS DOUBLE) / 100.0::DOUBLE AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units,
       count(*) AS orders
FROM lines
GROUP BY customer_id, category
ORDER BY sum(revenue_cents) DESC NULLS LAST, customer_id ASC NULLS FIRST, category ASC NULLS FIRST
