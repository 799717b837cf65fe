SELECT min(order_date) AS earliest_order, max(order_date) AS latest_order
FROM order_lines
