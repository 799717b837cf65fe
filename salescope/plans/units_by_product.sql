SELECT product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM order_lines
GROUP BY product_id
