SELECT o.order_id, o.customer_id, o.product_id, o.quantity, o.order_date, o.ingested_at,
       p.category, p.price
FROM order_lines o
JOIN products p ON o.product_id = p.product_id
