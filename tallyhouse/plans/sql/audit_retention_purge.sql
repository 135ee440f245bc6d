WITH dated AS (
    SELECT 'customer_errors' AS table_name, logged_at AS dated_at, TIMESTAMP '2025-01-01' - INTERVAL 90 DAY AS cutoff
    FROM customer_errors
    UNION ALL
    SELECT 'customer_staging', etl_load_date, TIMESTAMP '2025-01-01' - INTERVAL 7 DAY FROM customer_staging
)
SELECT table_name, count(cutoff) AS rows_before, count(*) FILTER (dated_at < cutoff) AS rows_deleted,
       rows_before - rows_deleted AS rows_kept, min(dated_at) FILTER (dated_at >= cutoff) AS oldest_kept
FROM (VALUES ('customer_errors'), ('customer_staging')) names(table_name) LEFT JOIN dated USING (table_name)
GROUP BY table_name
