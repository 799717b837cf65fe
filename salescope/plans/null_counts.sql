SELECT count(*) - count(order_id) AS order_id_nulls,
       count(*) - count(customer_id) AS customer_id_nulls,
       count(*) - count(product_id) AS product_id_nulls,
       count(*) - count(quantity) AS quantity_nulls,
       count(*) - count(order_date) AS order_date_nulls,
       count(*) - count(ingested_at) AS ingested_at_nulls
FROM order_lines
