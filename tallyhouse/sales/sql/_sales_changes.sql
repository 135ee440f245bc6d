-- changes: each accepted record against the version before it. loaded: the facts after all files.
${_sales_records},
changes AS MATERIALIZED (
    SELECT a.*, coalesce(lag(a.row_hash) OVER (PARTITION BY a.transaction_id ORDER BY a.source_file), f.row_hash) AS previous_hash,
           CASE WHEN previous_hash IS NULL THEN 'new' WHEN previous_hash = a.row_hash THEN 'unchanged' ELSE 'changed' END AS change_type
    FROM accepted a LEFT JOIN fact_sales f USING (transaction_id)
),
writes AS (SELECT * FROM changes WHERE change_type <> 'unchanged'),
last_writes AS (SELECT * FROM writes QUALIFY source_file = max(source_file) OVER (PARTITION BY transaction_id)),
loaded AS (
    SELECT ${_sale_columns}, source_file, loaded_at, updated_at FROM fact_sales ANTI JOIN writes USING (transaction_id)
    UNION ALL
    SELECT ${_sale_columns}, source_file, coalesce(loaded_at, TIMESTAMP '2026-01-01'),
           CASE WHEN transaction_id IN (SELECT transaction_id FROM writes WHERE change_type = 'changed')
                THEN TIMESTAMP '2026-01-01' END
    FROM last_writes LEFT JOIN (SELECT transaction_id, loaded_at FROM fact_sales) USING (transaction_id)
),
file_marks AS (
    SELECT source_file,
           greatest((SELECT max(transaction_date) FROM fact_sales),
                    (SELECT max(transaction_date) FROM accepted a WHERE a.source_file < files.source_file)) AS watermark,
           greatest((SELECT max(transaction_date) FROM fact_sales),
                    (SELECT max(transaction_date) FROM accepted a WHERE a.source_file <= files.source_file)) AS watermark_after
    FROM (SELECT DISTINCT source_file FROM sales_feed) files
)
