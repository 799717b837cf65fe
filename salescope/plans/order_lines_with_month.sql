SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS order_month
FROM order_lines
