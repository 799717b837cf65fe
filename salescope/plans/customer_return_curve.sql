WITH purchases AS (
    SELECT DISTINCT o.customer_id, CAST(o.order_date AS DATE) AS day
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    WHERE o.customer_id IS NOT NULL AND o.order_date IS NOT NULL AND o.quantity > 0
),
waits AS (
    SELECT least(row_number() OVER own, 3) AS purchase_number, day, lead(day) OVER own AS next_day
    FROM purchases
    WINDOW own AS (PARTITION BY customer_id ORDER BY day)
),
lengths AS (
    SELECT purchase_number, next_day IS NOT NULL AS closed,
           coalesce(next_day, (SELECT max(day) FROM purchases)) - day AS days
    FROM waits
),
steps AS (
    SELECT s.purchase_number, s.days, s.returned,
           (SELECT count(*) FROM lengths l WHERE l.purchase_number = s.purchase_number AND l.days >= s.days) AS waiting
    FROM (SELECT purchase_number, days, count(*) AS returned FROM lengths WHERE closed GROUP BY ALL) s
)
SELECT CAST(purchase_number AS INTEGER) AS purchase_number, CAST(days AS INTEGER) AS days, waiting, returned,
       1 - product(1 - returned / waiting) OVER (PARTITION BY purchase_number ORDER BY days) AS return_share
FROM steps
ORDER BY purchase_number, days
