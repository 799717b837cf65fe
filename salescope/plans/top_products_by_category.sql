WITH lines AS (
    SELECT o.product_id, o.quantity, p.category, p.product_name,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
),
per_product AS (
    SELECT category, product_id, product_name,
           sum(revenue_cents) AS cents,
           CAST(sum(quantity) AS BIGINT) AS units,
           count(*) AS lines
    FROM lines
    GROUP BY category, product_id, product_name
),
ranked AS (
    SELECT *,
           CAST(row_number() OVER (PARTITION BY category ORDER BY cents DESC NULLS LAST, product_id ASC) AS INTEGER) AS rank
    FROM per_product
)
SELECT category, rank, product_id, product_name,
       CAST(cents AS DOUBLE) / 100.0::DOUBLE AS revenue,
       units, lines
FROM ranked
WHERE rank <= 5
ORDER BY category ASC NULLS FIRST, rank
