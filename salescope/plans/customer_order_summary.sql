SELECT customer_id,
       count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(sum(quantity) AS DOUBLE) / CAST(nullif(count(quantity), 0) AS DOUBLE) AS avg_order_size
FROM order_lines
GROUP BY customer_id
ORDER BY order_count DESC, customer_id ASC NULLS FIRST
