WITH limits(table_name, column_name, max_allowed) AS (
    VALUES ('dim_product', 'product_id', 20), ('dim_product', 'product_name', 200), ('dim_product', 'category', 100),
           ('dim_customer', 'customer_id', 20), ('fact_sales', 'transaction_id', 50), ('fact_sales', 'customer_id', 20),
           ('fact_sales', 'product_id', 20), ('fact_sales', 'region', 50)
),
texts AS (
    SELECT 'dim_product' AS table_name, column_name, text
    FROM dim_product UNPIVOT (text FOR column_name IN (product_id, product_name, category))
    UNION ALL
    SELECT 'dim_customer', 'customer_id', customer_id FROM dim_customer
    UNION ALL
    SELECT 'fact_sales', column_name, text
    FROM fact_sales UNPIVOT (text FOR column_name IN (transaction_id, customer_id, product_id, region))
)
SELECT table_name, column_name, max_allowed, max(length(text)) AS longest, count(text) AS rows_checked,
       count(*) FILTER (length(text) > max_allowed) AS violations
FROM limits LEFT JOIN texts USING (table_name, column_name) GROUP BY 1, 2, 3
