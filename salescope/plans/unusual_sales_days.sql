WITH lines AS (
    SELECT DISTINCT o.order_id, p.category, o.quantity, CAST(o.order_date AS DATE) AS day
    FROM order_lines o JOIN products p ON o.product_id = p.product_id
    WHERE o.order_date IS NOT NULL
),
calendar AS (
    SELECT category, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
    FROM lines GROUP BY category
),
daily AS (
    SELECT c.category, c.day, coalesce(sum(l.quantity), 0) AS units
    FROM calendar c LEFT JOIN lines l ON l.day = c.day AND l.category IS NOT DISTINCT FROM c.category
    GROUP BY ALL
),
near AS (
    SELECT a.category, a.day, a.units, median(b.units) AS usual_units, list(b.units) AS units_near
    FROM daily a
    JOIN daily b ON a.category IS NOT DISTINCT FROM b.category
        AND abs(a.day - b.day) <= 28 AND (a.day - b.day) % 7 = 0
    GROUP BY ALL
),
scored AS (
    SELECT *, (units - usual_units) / greatest(
        1.4826::DOUBLE * list_aggregate(list_transform(units_near, lambda x: abs(x - usual_units)), 'median'),
        sqrt(usual_units)) AS score
    FROM near
    WHERE usual_units >= 20
)
SELECT category, day, CAST(units AS BIGINT) AS units, usual_units, score
FROM scored
WHERE abs(score) >= 5
ORDER BY day, category NULLS FIRST
