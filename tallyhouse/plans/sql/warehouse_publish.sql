WITH ${_stored_star}, ${_publishable}
SELECT * EXCLUDE (warehouse_run_id) FROM wh_fact_sales ANTI JOIN to_publish USING (transaction_id)
UNION ALL
SELECT ${_warehouse_columns}, source_file, load_run_id, coalesce(first_loaded, TIMESTAMP '2026-01-01'),
       CASE WHEN first_loaded IS NOT NULL THEN TIMESTAMP '2026-01-01' END
FROM to_publish LEFT JOIN (SELECT transaction_id, loaded_at AS first_loaded FROM wh_fact_sales) USING (transaction_id)
