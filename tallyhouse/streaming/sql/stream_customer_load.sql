WITH ${_customer_records}
SELECT ${_customer_columns}, file_id, source_row_num FROM last_valid
UNION ALL
SELECT ${_customer_columns}, NULL, NULL FROM customer_master ANTI JOIN last_valid USING (customer_id)
