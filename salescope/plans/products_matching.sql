SELECT *
FROM products
WHERE regexp_matches(product_name, '^[A-M]')
