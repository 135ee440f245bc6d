WITH orphans AS (
    SELECT 'store_product' AS relation, product_id AS missing_id, net_amount, transaction_date
    FROM fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'store_customer', customer_id, net_amount, transaction_date FROM fact_sales ANTI JOIN dim_customer USING (customer_id)
    UNION ALL
    SELECT 'unpublished_customer', customer_id, net_amount, transaction_date
    FROM fact_sales ANTI JOIN wh_dim_customer USING (customer_id)
    UNION ALL
    SELECT 'undescribed_customer', customer_id, net_amount, transaction_date
    FROM fact_sales ANTI JOIN customer_master USING (customer_id)
    UNION ALL
    SELECT 'warehouse_product', product_id, net_amount, transaction_date
    FROM wh_fact_sales ANTI JOIN dim_product USING (product_id)
    UNION ALL
    SELECT 'warehouse_customer', customer_id, net_amount, transaction_date
    FROM wh_fact_sales ANTI JOIN wh_dim_customer USING (customer_id)
)
SELECT relation, missing_id, count(*) AS fact_rows, ${_net_total} AS net_total, max(transaction_date) AS last_sale
FROM orphans GROUP BY 1, 2
