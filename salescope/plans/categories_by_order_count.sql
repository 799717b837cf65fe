WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
sums AS (
    SELECT category,
           sum(revenue_cents) AS cents,
           CAST(sum(quantity) AS BIGINT) AS total_units_sold,
           count(*) AS order_count,
           count(revenue_cents) AS priced,
           count(quantity) AS qty_n
    FROM lines
    GROUP BY category
)
SELECT category,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       total_units_sold,
       order_count,
       CAST(cents AS DOUBLE) / CAST(nullif(priced, 0) * 100 AS DOUBLE) AS avg_order_value,
       CAST(round(CAST(CAST(CAST(total_units_sold AS DOUBLE) / CAST(nullif(qty_n, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_units_per_order
FROM sums
ORDER BY order_count DESC, category ASC NULLS FIRST
