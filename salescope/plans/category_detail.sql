WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
sums AS (
    SELECT category,
           sum(revenue_cents) AS cents,
           CAST(sum(quantity) AS BIGINT) AS total_quantity,
           count(*) AS order_count,
           count(quantity) AS qty_n,
           sum(CAST(round(price * 100) AS BIGINT)) AS price_cents,
           count(price) AS price_n,
           count(DISTINCT product_id) AS unique_products
    FROM lines
    GROUP BY category
)
SELECT category,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       total_quantity,
       order_count,
       CAST(price_cents AS DOUBLE) / CAST(nullif(price_n, 0) * 100 AS DOUBLE) AS avg_price,
       CAST(round(CAST(CAST(CAST(total_quantity AS DOUBLE) / CAST(nullif(qty_n, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS avg_units_per_order,
       unique_products
FROM sums
ORDER BY cents DESC NULLS LAST, category ASC NULLS FIRST
