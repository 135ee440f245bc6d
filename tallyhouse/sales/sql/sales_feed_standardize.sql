WITH ${_sales_records}
SELECT record_id, transaction_id, customer_id, product_id, product_name, product_category, region, transaction_date,
       CASE WHEN transaction_date IS NOT NULL THEN date_layout END AS date_layout
FROM cleaned
