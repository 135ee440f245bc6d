WITH ${_sales_records}
SELECT * FROM accepted
