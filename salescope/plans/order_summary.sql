SELECT count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units,
       CAST(sum(quantity) AS DOUBLE) / CAST(nullif(count(quantity), 0) AS DOUBLE) AS avg_quantity,
       min(quantity) AS min_quantity,
       max(quantity) AS max_quantity
FROM order_lines
