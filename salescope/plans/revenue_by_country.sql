WITH lines AS (
    SELECT o.customer_id, CAST(round(p.price * 100) AS BIGINT) * o.quantity AS cents
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
),
registry AS (SELECT DISTINCT customer_id, country FROM shoppers)
SELECT r.country, CAST(sum(l.cents) AS DOUBLE) / 100.0::DOUBLE AS total_revenue,
       count(*) AS order_count, count(DISTINCT l.customer_id) AS customer_count
FROM lines l LEFT JOIN registry r ON l.customer_id = r.customer_id
GROUP BY r.country
ORDER BY sum(l.cents) DESC NULLS LAST, r.country ASC NULLS FIRST
