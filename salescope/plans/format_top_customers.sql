WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
totals AS (
    SELECT customer_id,
           sum(revenue_cents) AS cents,
           count(*) AS order_count,
           count(revenue_cents) AS priced
    FROM lines
    GROUP BY customer_id
),
top AS (
    SELECT customer_id,
           CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_spend,
           order_count,
           CAST(cents AS DOUBLE) / CAST(nullif(priced, 0) * 100 AS DOUBLE) AS avg_order_value,
           cents
    FROM totals
    ORDER BY cents DESC NULLS LAST, customer_id ASC NULLS FIRST
    LIMIT 10
)
SELECT customer_id,
       format('{:,.2f}', CAST(round(CAST(CAST(total_spend AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE)) AS Spend,
       order_count,
       CAST(round(CAST(CAST(avg_order_value AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS Avg_Order
FROM top
ORDER BY cents DESC NULLS LAST, customer_id ASC NULLS FIRST
