SELECT copy_no, * EXCLUDE (copy_no) REPLACE (transaction_id || '-' || copy_no AS transaction_id)
FROM (SELECT unnest([0, 1, 2]) AS copy_no, ${_sale_columns} FROM fact_sales)
