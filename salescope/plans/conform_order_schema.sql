SELECT order_id, customer_id, product_id,
       CAST(quantity AS INTEGER) AS quantity,
       CAST(order_date AS DATE) AS order_date
FROM order_lines
