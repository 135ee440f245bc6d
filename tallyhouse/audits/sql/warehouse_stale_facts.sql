SELECT transaction_id,
       concat_ws(',', if(f.customer_id = w.customer_id, NULL, 'customer_id'), if(f.product_id = w.product_id, NULL, 'product_id'),
                 if(f.quantity = w.quantity, NULL, 'quantity'), if(f.unit_price = w.unit_price, NULL, 'unit_price'),
                 if(f.discount = w.discount, NULL, 'discount'), if(f.gross_amount = w.gross_amount, NULL, 'gross_amount'),
                 if(f.discount_amount = w.discount_amount, NULL, 'discount_amount'),
                 if(f.net_amount = w.net_amount, NULL, 'net_amount'),
                 if(f.transaction_date = w.transaction_date, NULL, 'transaction_date'),
                 if(f.region = w.region, NULL, 'region'), if(f.row_hash = w.row_hash, NULL, 'row_hash')) AS differing_columns,
       (f.net_amount - w.net_amount)::DECIMAL(29, 4) AS net_difference, f.row_hash = w.row_hash AS needs_repair
FROM (SELECT ${_warehouse_columns} FROM fact_sales) f JOIN wh_fact_sales w USING (transaction_id)
WHERE differing_columns <> ''
