WITH ${_stored_star}, ${_publishable},
runs AS (SELECT run_no, run_no > 1 AND (SELECT fits FROM fit) AS succeeded FROM (VALUES (1), (2), (3)) numbers(run_no)),
inserts AS (SELECT count(*) AS n FROM to_publish ANTI JOIN wh_fact_sales USING (transaction_id)),
updates AS (SELECT count(*) AS n FROM to_publish SEMI JOIN wh_fact_sales USING (transaction_id)),
newcomers AS (SELECT count(*) AS n FROM dim_customer ANTI JOIN wh_dim_customer USING (customer_id))
SELECT run_no, if(succeeded, 'SUCCEEDED', 'FAILED') AS status,
       (SELECT count(*) FROM dim_product) AS products_read, (SELECT count(*) FROM dim_customer) AS customers_read,
       (SELECT count(*) FROM fact_sales) AS sales_read,
       CASE WHEN succeeded THEN if(run_no = 2, (SELECT n FROM inserts), 0) END AS sales_inserted,
       CASE WHEN succeeded THEN if(run_no = 2, (SELECT n FROM updates), 0) END AS sales_updated,
       (SELECT count(*) FROM wh_fact_sales) + if(succeeded, (SELECT n FROM inserts), 0) AS fact_rows,
       (SELECT count(*) FROM wh_dim_customer) + if(succeeded, (SELECT n FROM newcomers), 0) AS customer_rows
FROM runs
