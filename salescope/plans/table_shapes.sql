SELECT 'order_lines' AS table_name, count(*) AS row_count, 6 AS column_count FROM order_lines
UNION ALL
SELECT 'products', count(*), 6 FROM products
UNION ALL
SELECT 'shoppers', count(*), 7 FROM shoppers
UNION ALL
SELECT 'flat_txns', count(*), 6 FROM flat_txns
