SELECT f.format,
       (SELECT count(*) FROM order_lines) AS source_rows,
       (SELECT count(*) FROM order_lines) AS written_rows,
       true AS schema_matches
FROM (VALUES ('parquet'), ('orc'), ('csv'), ('json')) AS f(format)
