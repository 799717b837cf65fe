WITH o AS (
    SELECT *, row_number() OVER (PARTITION BY order_id) AS copy FROM order_lines
),
s AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id) AS copy, lower(trim(email, ' ')) AS address FROM shoppers
),
shared AS (SELECT address FROM s WHERE address IS NOT NULL GROUP BY address HAVING count(DISTINCT customer_id) > 1),
broken AS (
    SELECT 'order_lines' AS table_name, 'repeated_row' AS rule, count(*) AS rows_checked, count(*) FILTER (WHERE copy > 1) AS rows_failed FROM o
    UNION ALL SELECT 'order_lines', 'missing_product', count(*), count(*) FILTER (WHERE product_id IS NULL) FROM o
    UNION ALL SELECT 'order_lines', 'missing_quantity', count(*), count(*) FILTER (WHERE quantity IS NULL) FROM o
    UNION ALL SELECT 'order_lines', 'missing_order_date', count(*), count(*) FILTER (WHERE order_date IS NULL) FROM o
    UNION ALL SELECT 'order_lines', 'non_positive_quantity', count(*), count(*) FILTER (WHERE quantity <= 0) FROM o
    UNION ALL SELECT 'order_lines', 'unknown_product', count(*), count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM products)) FROM o
    UNION ALL SELECT 'order_lines', 'unknown_customer', count(*), count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM shoppers)) FROM o
    UNION ALL SELECT 'products', 'missing_price', count(*), count(*) FILTER (WHERE price IS NULL) FROM products
    UNION ALL SELECT 'products', 'missing_category', count(*), count(*) FILTER (WHERE category IS NULL) FROM products
    UNION ALL SELECT 'products', 'non_positive_price', count(*), count(*) FILTER (WHERE price <= 0) FROM products
    UNION ALL SELECT 'products', 'odd_category', count(*), count(*) FILTER (WHERE category NOT IN ('Electronics', 'Clothing', 'Home', 'Sports', 'Books')) FROM products
    UNION ALL SELECT 'shoppers', 'repeated_row', count(*), count(*) FILTER (WHERE copy > 1) FROM s
    UNION ALL SELECT 'shoppers', 'shared_email', count(*), count(*) FILTER (WHERE address IN (SELECT address FROM shared)) FROM s
)
SELECT table_name, rule, rows_checked, rows_failed FROM broken
