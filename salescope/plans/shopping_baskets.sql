WITH lines AS (
    SELECT DISTINCT o.order_id, o.customer_id, o.order_date, o.product_id, o.quantity, p.price
    FROM order_lines o LEFT JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL
),
marked AS (
    SELECT *, coalesce(order_date - lag(order_date) OVER w > INTERVAL 30 MINUTES, true) AS starts
    FROM lines WINDOW w AS (PARTITION BY customer_id ORDER BY order_date)
),
numbered AS (
    SELECT *, sum(CAST(starts AS INTEGER)) OVER (
        PARTITION BY customer_id ORDER BY order_date, CAST(NOT starts AS INTEGER) ROWS UNBOUNDED PRECEDING
    ) AS basket
    FROM marked
)
SELECT customer_id, min(order_date) AS basket_start, max(order_date) AS basket_end, count(*) AS line_count,
       count(DISTINCT product_id) AS product_count, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(CAST(round(price * 100) AS BIGINT) * quantity), 0) AS DOUBLE) / 100.0::DOUBLE AS revenue
FROM numbered
GROUP BY customer_id, basket
