WITH ${_sales_changes},
files AS (
    SELECT source_file, count(*) FILTER (change_type IS NULL) AS rejected, count(*) FILTER (change_type = 'new') AS inserted,
           count(*) FILTER (change_type = 'changed') AS updated, count(*) FILTER (change_type = 'unchanged') AS skipped
    FROM sales_feed LEFT JOIN changes USING (source_file, record_id) GROUP BY source_file
),
attempts AS (
    SELECT source_file, 1 AS attempt, rejected AS rows_rejected, inserted AS rows_inserted, updated AS rows_updated,
           skipped AS rows_skipped
    FROM files
    UNION ALL
    SELECT source_file, 2, rejected, 0, 0, inserted + updated + skipped FROM files
)
SELECT *, ((SELECT count(*) FROM fact_sales) + sum(rows_inserted) OVER so_far)::BIGINT AS fact_rows,
       (sum(rows_rejected) OVER so_far)::BIGINT AS quarantined_rows
FROM attempts WINDOW so_far AS (ORDER BY source_file, attempt)
