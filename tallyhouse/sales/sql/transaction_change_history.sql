WITH ${_sales_changes},
versions AS (
    SELECT ${_sale_columns}, NULL AS source_file FROM fact_sales
    UNION ALL
    SELECT ${_sale_columns}, source_file FROM writes
),
steps AS (
    SELECT *, lag(versions) OVER history AS was, row_number() OVER history - 1 AS change_no
    FROM versions WINDOW history AS (PARTITION BY transaction_id ORDER BY source_file NULLS FIRST)
)
SELECT transaction_id, change_no, source_file,
       coalesce(nullif(concat_ws(',',
           CASE WHEN customer_id <> was.customer_id THEN 'customer_id' END,
           CASE WHEN product_id <> was.product_id THEN 'product_id' END,
           CASE WHEN quantity <> was.quantity THEN 'quantity' END,
           CASE WHEN unit_price <> was.unit_price THEN 'unit_price' END,
           CASE WHEN discount <> was.discount THEN 'discount' END,
           CASE WHEN transaction_date <> was.transaction_date THEN 'transaction_date' END,
           CASE WHEN region <> was.region THEN 'region' END), ''), 'product_details') AS changed_fields,
       was.net_amount AS net_before, net_amount AS net_after
FROM steps WHERE change_no > 0
