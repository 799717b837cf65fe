SELECT *
FROM order_lines
WHERE quantity >= 5
