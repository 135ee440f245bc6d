-- Given the clauses store_facts, store_products and store_customers. fit: whether the warehouse can hold
-- them. to_publish: the facts that a publish writes.
fit AS (
    SELECT NOT EXISTS (
        SELECT 1 FROM (SELECT ${_warehouse_columns} FROM store_facts)
        WHERE length(transaction_id) > 50 OR length(customer_id) > 20 OR length(product_id) > 20 OR length(region) > 50
           OR list_count([quantity, unit_price, discount, gross_amount, discount_amount, net_amount]) < 6
        UNION ALL
        SELECT 1 FROM store_products
        WHERE length(product_id) > 20 OR length(product_name) > 200 OR length(category) > 100
           OR try_cast(list_price AS DECIMAL(19, 4)) IS NULL
        UNION ALL
        SELECT 1 FROM store_customers WHERE length(customer_id) > 20
    ) AS fits
),
to_publish AS (
    SELECT * FROM store_facts ANTI JOIN wh_fact_sales USING (transaction_id, row_hash) WHERE (SELECT fits FROM fit)
)
