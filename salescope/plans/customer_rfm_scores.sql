WITH purchases AS (
    SELECT DISTINCT o.order_id, o.customer_id, CAST(o.order_date AS DATE) AS day,
           coalesce(CAST(round(p.price * 100) AS BIGINT) * o.quantity, 0) AS cents
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND o.quantity > 0
),
measures AS (
    SELECT customer_id, (SELECT max(day) FROM purchases) - max(day) AS recency_days,
           count(*) AS order_count, CAST(sum(cents) AS BIGINT) AS cents
    FROM purchases GROUP BY customer_id
),
worse AS (
    SELECT *, count(*) OVER () AS n,
           rank() OVER (ORDER BY recency_days DESC) - 1 AS r,
           rank() OVER (ORDER BY order_count) - 1 AS f,
           rank() OVER (ORDER BY cents) - 1 AS m
    FROM measures
)
SELECT customer_id, CAST(recency_days AS INTEGER) AS recency_days, order_count,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       CAST(1 + 5 * r // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * f // n AS INTEGER) AS frequency_score,
       CAST(1 + 5 * m // n AS INTEGER) AS monetary_score
FROM worse
