SELECT o.*,
       CASE
           WHEN o.product_id IS NULL THEN 'missing_product'
           WHEN o.product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
           WHEN o.quantity IS NULL THEN 'missing_quantity'
           WHEN o.order_date IS NULL THEN 'missing_order_date'
       END AS reason
FROM order_lines o
WHERE o.product_id IS NULL
   OR o.product_id NOT IN (SELECT product_id FROM products)
   OR o.quantity IS NULL
   OR o.order_date IS NULL
