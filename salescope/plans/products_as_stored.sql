SELECT *
FROM products
