WITH d AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
           date_diff('second', order_date, ingested_at) AS delay
    FROM order_lines
),
g AS (
    SELECT month, count(*) AS lines, count(*) FILTER (WHERE delay > 3600) AS late_lines, max(delay) AS max_delay
    FROM d
    GROUP BY month
)
SELECT month,
       lines,
       late_lines,
       CAST(round(CAST(CAST(late_lines * 100.0::DOUBLE / lines AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS late_pct,
       CAST(round(CAST(CAST(max_delay / 3600.0::DOUBLE AS VARCHAR) AS DECIMAL(38, 18)), 2) AS DOUBLE) AS max_delay_hours
FROM g
ORDER BY month ASC NULLS FIRST
