WITH ${_customer_records}
SELECT file_id, CASE WHEN readable THEN 'SUCCESS' ELSE 'FAILED' END AS status, count(source_row_num) AS rows_read,
       count(source_row_num) FILTER (error_reason IS NULL) AS rows_staged,
       count(DISTINCT customer_id) FILTER (error_reason IS NULL) AS customers,
       count(*) FILTER (error_reason = 'Invalid loyalty_points type/value') AS mistyped_points,
       count(*) FILTER (error_reason = 'Missing customer_id') AS missing_id,
       count(*) FILTER (error_reason = 'Negative loyalty points') AS negative_points,
       count(*) FILTER (error_reason = 'Invalid email') AS invalid_email,
       count(*) FILTER (error_reason = 'Overlong customer_id') AS overlong_id
FROM files LEFT JOIN customer_records USING (file_id) GROUP BY file_id, readable
