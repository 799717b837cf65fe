WITH lines AS (
    SELECT o.customer_id, o.order_date
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND o.quantity > 0
),
months AS (
    SELECT customer_id, count(DISTINCT date_trunc('month', order_date)) AS n_months
    FROM lines
    GROUP BY customer_id
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(registration_date)) AS DATE) AS cohort_month
    FROM shoppers
    GROUP BY customer_id
),
grouped AS (
    SELECT c.cohort_month, count(*) AS buyers, count(*) FILTER (WHERE m.n_months >= 2) AS repeat_buyers
    FROM months m
    LEFT JOIN cohorts c ON m.customer_id = c.customer_id
    GROUP BY 1
)
SELECT cohort_month, buyers, repeat_buyers,
       CAST(round(CAST(CAST(repeat_buyers * 100.0::DOUBLE / buyers AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS repeat_pct
FROM grouped
ORDER BY cohort_month ASC NULLS FIRST
