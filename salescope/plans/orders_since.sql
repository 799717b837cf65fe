SELECT *
FROM order_lines
WHERE order_date >= TIMESTAMP '2025-06-01 00:00:00'
