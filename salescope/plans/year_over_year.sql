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
),
keyed AS (
    SELECT month, cents, CAST(year(month) AS INTEGER) AS year, CAST(month(month) AS INTEGER) AS month_num
    FROM sums
),
paired AS (
    SELECT k.*, p.cents AS prev_cents
    FROM keyed k
    LEFT JOIN keyed p ON p.month_num = k.month_num AND p.year = k.year - 1
)
SELECT month,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS current_revenue,
       year,
       month_num,
       CAST(prev_cents AS DOUBLE) / 100.0::DOUBLE AS prev_year_revenue,
       CAST(round(CAST(CAST(CAST((cents - prev_cents) * 100 AS DOUBLE) / CAST(nullif(prev_cents, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS yoy_growth_pct
FROM paired
ORDER BY month ASC NULLS FIRST
