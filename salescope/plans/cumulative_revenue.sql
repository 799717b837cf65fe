WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
sums AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, sum(revenue_cents) AS cents
    FROM lines
    GROUP BY 1
)
SELECT month,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS current_revenue,
       CAST(sum(cents) OVER (ORDER BY month ASC NULLS FIRST ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / 100.0::DOUBLE AS cumulative_revenue
FROM sums
ORDER BY month ASC NULLS FIRST
