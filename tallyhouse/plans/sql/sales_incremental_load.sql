WITH ${_sales_changes}
SELECT * FROM loaded
