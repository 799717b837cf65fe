SELECT date_trunc('month', order_date)::TIMESTAMP AS month,
       count(order_id) AS order_count
FROM order_lines
GROUP BY 1
ORDER BY 1 ASC NULLS FIRST
