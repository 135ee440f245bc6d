WITH ${_sales_records}
SELECT source_file, count(*) AS records, count(*) FILTER (NOT valid) AS invalid,
       count(reject_reason) FILTER (valid) AS duplicates, count(DISTINCT transaction_id) FILTER (valid) AS accepted,
       max(transaction_date) FILTER (valid) AS latest_date, 100 * count(reject_reason) / count(*) AS reject_pct
FROM sales_records GROUP BY source_file
