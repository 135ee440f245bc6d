SELECT ${_customer_columns}, updated_at IS NULL AS added FROM wh_dim_customer FULL JOIN dim_customer USING (customer_id)
