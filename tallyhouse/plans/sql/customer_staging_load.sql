WITH ${_customer_records}
SELECT file_id, source_row_num, ${_customer_columns} FROM customer_records WHERE error_reason IS NULL
