WITH ${_sales_changes}
SELECT transaction_id, source_file, transaction_date, watermark, watermark::DATE - transaction_date::DATE AS days_late
FROM changes JOIN file_marks USING (source_file)
WHERE change_type = 'new' AND transaction_date <= watermark
