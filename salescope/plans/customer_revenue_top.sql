WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
totals AS (
    SELECT customer_id, sum(revenue_cents) AS cents, count(order_id) AS order_count
    FROM lines
    GROUP BY customer_id
)
SELECT customer_id,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       order_count,
       CAST(cents AS DOUBLE) / CAST(nullif(order_count, 0) * 100 AS DOUBLE) AS avg_order_value
FROM totals
ORDER BY cents DESC NULLS LAST, customer_id ASC NULLS FIRST
LIMIT 10
