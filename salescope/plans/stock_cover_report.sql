WITH latest AS (SELECT CAST(max(order_date) AS DATE) AS day FROM order_lines),
recent AS (
    SELECT DISTINCT order_id, product_id, quantity
    FROM order_lines, latest
    WHERE CAST(order_date AS DATE) BETWEEN day - 89 AND day
),
sold AS (SELECT product_id, sum(quantity) AS units FROM recent GROUP BY product_id)
SELECT p.product_id, p.product_name, p.category, p.stock, CAST(coalesce(s.units, 0) AS BIGINT) AS units_sold,
       CASE WHEN s.units > 0 THEN CAST(p.stock * 90 AS DOUBLE) / CAST(s.units AS DOUBLE) END AS days_of_cover
FROM products p LEFT JOIN sold s ON p.product_id = s.product_id
ORDER BY days_of_cover ASC NULLS LAST, p.product_id
