WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
customers AS (
    SELECT customer_id, sum(revenue_cents) AS cents
    FROM lines
    GROUP BY customer_id
    ORDER BY cents DESC NULLS LAST, customer_id ASC NULLS FIRST
    LIMIT 10
),
categories AS (
    SELECT category, sum(revenue_cents) AS cents FROM lines GROUP BY category
),
months AS (
    SELECT date_trunc('month', order_date) AS month, sum(revenue_cents) AS cents FROM lines GROUP BY 1
)
SELECT 'top_customers' AS report, count(*) AS row_count,
       CAST(sum(cents) AS DOUBLE) / 100.0::DOUBLE AS total_revenue
FROM customers
UNION ALL
SELECT 'sales_by_category', count(*), CAST(sum(cents) AS DOUBLE) / 100.0::DOUBLE FROM categories
UNION ALL
SELECT 'monthly_trends', count(*), CAST(sum(cents) AS DOUBLE) / 100.0::DOUBLE FROM months
