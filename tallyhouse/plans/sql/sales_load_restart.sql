WITH ${_sales_changes},
stages(stage, failed_runs, complete) AS (VALUES ('before', 0, false), ('failed', 1, false), ('restarted', 1, true)),
done AS (
    SELECT stage, source_file FROM stages, file_marks WHERE complete OR source_file < (SELECT max(source_file) FROM sales_feed)
),
versions AS (
    SELECT stage, transaction_id, net_amount, NULL AS source_file FROM stages, fact_sales
    UNION ALL
    SELECT stage, transaction_id, net_amount, source_file FROM done JOIN writes USING (source_file)
),
facts AS (
    SELECT * FROM versions
    QUALIFY row_number() OVER (PARTITION BY stage, transaction_id ORDER BY source_file DESC NULLS LAST) = 1
),
written AS (SELECT * FROM done JOIN writes USING (source_file))
SELECT stage,
       (SELECT count(*) FROM facts f WHERE f.stage = s.stage) AS fact_rows,
       (SELECT coalesce(round(sum(net_amount::DECIMAL(28, 6)), 2), 0)::DOUBLE FROM facts f WHERE f.stage = s.stage) AS net_total,
       (SELECT count(*) FROM (SELECT product_id FROM dim_product UNION SELECT product_id FROM written w WHERE w.stage = s.stage))
           AS product_rows,
       (SELECT count(*) FROM (SELECT customer_id FROM dim_customer UNION SELECT customer_id FROM written w WHERE w.stage = s.stage))
           AS customer_rows,
       (SELECT count(reject_reason) FROM done d JOIN sales_records USING (source_file) WHERE d.stage = s.stage) AS quarantined_rows,
       greatest((SELECT max(transaction_date) FROM fact_sales),
                (SELECT max(watermark_after) FROM done d JOIN file_marks USING (source_file) WHERE d.stage = s.stage)) AS watermark,
       -- An empty feed has no run that could fail.
       least(failed_runs, (SELECT count(*) FROM file_marks)) AS failed_runs
FROM stages s
