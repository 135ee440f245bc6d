WITH ${_sales_records}
SELECT * EXCLUDE (source_file, discount_sent) FROM flat
