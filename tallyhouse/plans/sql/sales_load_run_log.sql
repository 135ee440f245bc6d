WITH ${_sales_changes}
SELECT source_file, 'SUCCESS' AS status, count(*) AS rows_extracted, count(*) FILTER (change_type IS NULL) AS rows_rejected,
       count(*) FILTER (change_type = 'new') AS rows_inserted, count(*) FILTER (change_type = 'changed') AS rows_updated,
       count(*) FILTER (change_type = 'unchanged') AS rows_skipped,
       count(*) FILTER (change_type = 'new' AND transaction_date <= watermark) AS rows_late, watermark_after
FROM sales_feed LEFT JOIN changes USING (source_file, record_id) JOIN file_marks USING (source_file)
GROUP BY source_file, watermark_after
