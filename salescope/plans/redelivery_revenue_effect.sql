WITH lines AS (
    SELECT o.order_id, CAST(date_trunc('month', o.order_date) AS DATE) AS month,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS cents
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
),
reported AS (SELECT month, sum(cents) AS cents, count(*) AS n FROM lines GROUP BY month),
actual AS (SELECT month, sum(cents) AS cents, count(*) AS n FROM (SELECT DISTINCT * FROM lines) GROUP BY month)
SELECT r.month, CAST(r.cents AS DOUBLE) / 100.0::DOUBLE AS reported_revenue,
       CAST(a.cents AS DOUBLE) / 100.0::DOUBLE AS actual_revenue,
       r.n AS line_count, r.n - a.n AS repeated_lines
FROM reported r JOIN actual a ON r.month IS NOT DISTINCT FROM a.month
ORDER BY r.month ASC NULLS FIRST
