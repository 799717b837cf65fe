WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
sums AS (
    SELECT CAST(year(order_date) AS INTEGER) AS year,
           CAST(month(order_date) AS INTEGER) AS month,
           sum(revenue_cents) AS cents
    FROM lines
    GROUP BY 1, 2
),
trends AS (
    SELECT *,
           CASE WHEN year IS NOT NULL THEN lag(cents) OVER (PARTITION BY year IS NULL ORDER BY year, month) END AS prev_cents
    FROM sums
)
SELECT year, month,
       CASE WHEN year IS NOT NULL THEN printf('%04d-%02d', year, month) END AS year_month,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS monthly_revenue,
       CAST(prev_cents AS DOUBLE) / 100.0::DOUBLE AS previous_month_revenue,
       CAST(round(CAST(CAST(CAST((cents - prev_cents) * 100 AS DOUBLE) / CAST(nullif(prev_cents, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS mom_growth_pct
FROM trends
ORDER BY year ASC NULLS FIRST, month ASC NULLS FIRST
