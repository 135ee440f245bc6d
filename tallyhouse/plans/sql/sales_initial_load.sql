WITH ${_sales_records},
compared AS (
    SELECT *, lag(row_hash) OVER (PARTITION BY transaction_id ORDER BY source_file) AS previous_hash FROM accepted
)
SELECT ${_sale_columns}, source_file
FROM compared WHERE row_hash IS DISTINCT FROM previous_hash
QUALIFY source_file = max(source_file) OVER (PARTITION BY transaction_id)
