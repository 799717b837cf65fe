WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
sums AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           sum(revenue_cents) AS cents,
           count(*) AS transaction_count,
           count(revenue_cents) AS priced
    FROM lines
    GROUP BY 1
),
trends AS (
    SELECT month, cents, transaction_count, priced,
           CASE WHEN month IS NOT NULL THEN lag(cents) OVER (PARTITION BY month IS NULL ORDER BY month) END AS prev_cents
    FROM sums
),
report AS (
    SELECT month,
           CAST(cents AS DOUBLE) / 100.0::DOUBLE AS current_revenue,
           transaction_count,
           CAST(cents AS DOUBLE) / CAST(nullif(priced, 0) * 100 AS DOUBLE) AS avg_transaction_value,
           CAST(prev_cents AS DOUBLE) / 100.0::DOUBLE AS prev_revenue,
           CAST(round(CAST(CAST(CAST((cents - prev_cents) * 100 AS DOUBLE) / CAST(nullif(prev_cents, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS mom_growth_pct,
           cents
    FROM trends
)
SELECT CAST(sum(CAST(round(mom_growth_pct * 100) AS BIGINT)) AS DOUBLE)
       / CAST(nullif(count(mom_growth_pct), 0) * 100 AS DOUBLE) AS avg_monthly_growth
FROM report
