SELECT 'quantity' AS column_name,
       count(quantity) AS count,
       avg(CAST(quantity AS DOUBLE)) AS mean,
       stddev_samp(CAST(quantity AS DOUBLE)) AS stddev,
       CAST(min(quantity) AS DOUBLE) AS min,
       CAST(max(quantity) AS DOUBLE) AS max
FROM order_lines
UNION ALL
SELECT 'price', count(price), avg(price), stddev_samp(price), min(price), max(price)
FROM products
