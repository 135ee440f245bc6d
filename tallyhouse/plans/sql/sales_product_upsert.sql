WITH ${_sales_changes}
SELECT product_id, product_name, category, list_price, 'kept' AS action FROM dim_product ANTI JOIN writes USING (product_id)
UNION ALL
SELECT product_id, product_name, product_category, unit_price,
       CASE WHEN product_id IN (SELECT product_id FROM dim_product) THEN 'updated' ELSE 'inserted' END
FROM writes
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY source_file DESC, transaction_date DESC, transaction_id DESC) = 1
