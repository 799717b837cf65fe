WITH lines AS (
    SELECT o.*, p.category, p.price,
           CAST(round(p.price * 100) AS BIGINT) * o.quantity AS revenue_cents
    FROM order_lines o
    JOIN products p ON o.product_id = p.product_id
)
SELECT CAST(quarter(order_date) AS INTEGER) AS quarter,
       CAST(sum(revenue_cents) AS DOUBLE) / 100.0::DOUBLE AS quarterly_revenue
FROM lines
GROUP BY 1
