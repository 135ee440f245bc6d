WITH judged AS (
    SELECT 'dim_product' AS table_name, 'unique_key' AS rule, count(*) OVER (PARTITION BY product_id) > 1 AS broken FROM dim_product
    UNION ALL SELECT 'dim_product', 'list_price', list_price <= 0 FROM dim_product
    UNION ALL SELECT 'dim_customer', 'unique_key', count(*) OVER (PARTITION BY customer_id) > 1 FROM dim_customer
    UNION ALL SELECT 'customer_master', 'unique_key', count(*) OVER (PARTITION BY customer_id) > 1 FROM customer_master
    UNION ALL SELECT 'customer_master', 'loyalty_points', loyalty_points < 0 FROM customer_master
    UNION ALL SELECT 'etl_run_log', 'unique_key', count(*) OVER (PARTITION BY run_id) > 1 FROM etl_run_log
    UNION ALL SELECT 'etl_run_log', 'status', status NOT IN ('RUNNING', 'SUCCESS', 'FAILED') FROM etl_run_log
),
rules(table_name, rule) AS (
    VALUES ('dim_product', 'unique_key'), ('dim_product', 'list_price'), ('dim_customer', 'unique_key'),
           ('customer_master', 'unique_key'), ('customer_master', 'loyalty_points'),
           ('etl_run_log', 'unique_key'), ('etl_run_log', 'status')
)
SELECT table_name, rule, count(judged.rule) AS rows_checked, count(*) FILTER (broken) AS violations
FROM rules LEFT JOIN judged USING (table_name, rule) GROUP BY ALL
