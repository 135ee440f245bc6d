WITH ${_sales_records}
SELECT source_file, transaction_id, count(*) AS records, count(*) FILTER (valid) AS valid_records,
       count(DISTINCT row_hash) FILTER (valid) AS versions, min(record_id) FILTER (valid) AS kept_record_id,
       max(record_id) AS last_record_id
FROM sales_records WHERE transaction_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
