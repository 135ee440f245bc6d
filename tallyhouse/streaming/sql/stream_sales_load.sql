WITH ${_sales_records},
winners AS (SELECT * FROM accepted QUALIFY source_file = max(source_file) OVER (PARTITION BY transaction_id)),
writes AS (SELECT * FROM winners ANTI JOIN fact_sales USING (transaction_id, row_hash))
SELECT ${_sale_columns}, 'kept' AS action FROM fact_sales ANTI JOIN writes USING (transaction_id)
UNION ALL
SELECT ${_sale_columns}, if(transaction_id IN (SELECT transaction_id FROM fact_sales), 'updated', 'inserted') FROM writes
