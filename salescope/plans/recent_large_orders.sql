SELECT *
FROM order_lines
WHERE quantity > 2 AND order_date >= TIMESTAMP '2025-01-01 00:00:00'
