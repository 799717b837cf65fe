SELECT 'shoppers' AS table_name, count(*) AS row_count, CAST(7 AS INTEGER) AS column_count FROM shoppers
UNION ALL
SELECT 'products', count(*), CAST(6 AS INTEGER) FROM products
UNION ALL
SELECT 'order_lines', count(*), CAST(6 AS INTEGER) FROM order_lines
