WITH lines AS (
    SELECT o.customer_id, o.order_date,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL
),
monthly AS (
    SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS order_month, sum(revenue_cents) AS cents
    FROM lines
    GROUP BY 1, 2
),
cohorts AS (
    SELECT customer_id, CAST(date_trunc('month', min(registration_date)) AS DATE) AS cohort_month
    FROM shoppers
    GROUP BY customer_id
)
SELECT c.cohort_month, m.order_month,
       count(*) AS active_customers,
       CAST(sum(m.cents) AS DOUBLE) / 100.0::DOUBLE AS revenue
FROM monthly m
LEFT JOIN cohorts c ON m.customer_id = c.customer_id
GROUP BY 1, 2
ORDER BY 1 ASC NULLS FIRST, 2 ASC NULLS FIRST
