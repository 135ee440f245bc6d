WITH ${_sales_changes}
SELECT record_id, source_file, transaction_id, row_hash, previous_hash, change_type FROM changes
