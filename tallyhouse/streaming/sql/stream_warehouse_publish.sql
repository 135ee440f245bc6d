WITH writes AS (SELECT * FROM fact_sales ANTI JOIN wh_fact_sales USING (transaction_id, row_hash))
SELECT ${_sale_columns}, 'kept' AS action FROM wh_fact_sales ANTI JOIN writes USING (transaction_id)
UNION ALL
SELECT ${_warehouse_columns}, if(transaction_id IN (SELECT transaction_id FROM wh_fact_sales), 'updated', 'inserted') FROM writes
