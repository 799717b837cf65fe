WITH units AS (
    SELECT p.product_id, coalesce(sum(o.quantity), 0) AS units
    FROM products p LEFT JOIN order_lines o ON o.product_id = p.product_id
    GROUP BY p.product_id
),
ranked AS (SELECT units, row_number() OVER (ORDER BY units DESC) AS place, count(*) OVER () AS n FROM units),
tops AS (
    SELECT pct AS top_pct, (n * pct + 99) // 100 AS product_count, units, place
    FROM ranked, (VALUES (1), (10)) AS pcts(pct)
)
SELECT CAST(top_pct AS INTEGER) AS top_pct, CAST(max(product_count) AS BIGINT) AS product_count,
       CAST(sum(units) FILTER (WHERE place <= product_count) AS BIGINT) AS top_units,
       CAST(sum(units) AS BIGINT) AS total_units,
       CAST(sum(units) FILTER (WHERE place <= product_count) AS DOUBLE) / nullif(CAST(sum(units) AS DOUBLE), 0) AS unit_share
FROM tops
GROUP BY top_pct
ORDER BY top_pct
