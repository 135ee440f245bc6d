WITH store_facts AS MATERIALIZED (${sales_incremental_load}),
store_products AS MATERIALIZED (${sales_product_upsert}),
store_customers AS (${sales_customer_upsert}),
master AS MATERIALIZED (${customer_load}),
${_publishable},
facts AS (
    SELECT customer_id, product_id, net_amount FROM wh_fact_sales ANTI JOIN to_publish USING (transaction_id)
    UNION ALL
    SELECT customer_id, product_id, net_amount::DECIMAL(19, 4) FROM to_publish
),
products AS (
    SELECT product_id, category FROM store_products WHERE (SELECT fits FROM fit)
    UNION ALL
    SELECT product_id, category FROM dim_product WHERE NOT (SELECT fits FROM fit)
),
homes AS (
    SELECT customer_id, region FROM master
    UNION ALL
    SELECT customer_id, region FROM wh_dim_customer ANTI JOIN master USING (customer_id)
)
SELECT coalesce(region, '(none)') AS customer_region, coalesce(category, '(none)') AS category, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(net_amount)::DECIMAL(29, 4) AS total_sales
FROM facts LEFT JOIN products USING (product_id) LEFT JOIN homes USING (customer_id)
GROUP BY 1, 2
