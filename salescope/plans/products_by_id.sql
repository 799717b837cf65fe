SELECT *
FROM products
WHERE product_id IN (SELECT product_id FROM products ORDER BY product_id LIMIT 5)
   OR product_id = 42
