WITH bought AS (
    SELECT DISTINCT customer_id, product_id FROM order_lines
    WHERE customer_id IS NOT NULL AND quantity > 0 AND product_id IN (SELECT product_id FROM products)
),
buyers AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
popular AS (SELECT product_id, count(*) AS n FROM bought GROUP BY product_id)
SELECT a.product_id, b.product_id AS other_product_id, count(*) AS customers_both,
       CAST(count(*) AS DOUBLE) * any_value(buyers.n) / (CAST(any_value(pa.n) AS DOUBLE) * any_value(pb.n)) AS lift
FROM bought a
JOIN bought b ON a.customer_id = b.customer_id AND a.product_id < b.product_id
JOIN popular pa ON pa.product_id = a.product_id
JOIN popular pb ON pb.product_id = b.product_id
CROSS JOIN buyers
GROUP BY a.product_id, b.product_id
HAVING count(*) * 1000 >= any_value(buyers.n)
