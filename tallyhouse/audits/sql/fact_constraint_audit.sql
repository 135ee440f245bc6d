WITH facts AS (
    SELECT 'fact_sales' AS table_name,
           [${_broken_rules}, CASE WHEN customer_id NOT IN (SELECT customer_id FROM dim_customer) THEN 'customer' END] AS broken
    FROM fact_sales
    UNION ALL
    SELECT 'wh_fact_sales',
           [${_broken_rules}, CASE WHEN customer_id NOT IN (SELECT customer_id FROM wh_dim_customer) THEN 'customer' END]
    FROM wh_fact_sales
),
rules AS (
    SELECT table_name, unnest(['unique_key', 'quantity', 'unit_price', 'discount', 'region', 'gross_amount', 'net_amount',
                               'product', 'customer']) AS rule
    FROM (VALUES ('fact_sales'), ('wh_fact_sales')) names(table_name)
)
SELECT table_name, rule, count(broken) AS rows_checked, count(*) FILTER (list_contains(broken, rule)) AS violations
FROM rules LEFT JOIN facts USING (table_name) GROUP BY 1, 2
