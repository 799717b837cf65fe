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
),
total AS (SELECT sum(cents) AS all_cents FROM sums)
SELECT category,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       CAST(round(CAST(CAST(CAST(cents * 100 AS DOUBLE) / CAST(nullif(all_cents, 0) AS DOUBLE) AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS revenue_pct,
       total_units_sold,
       order_count
FROM sums, total
ORDER BY cents DESC NULLS LAST, category ASC NULLS FIRST
