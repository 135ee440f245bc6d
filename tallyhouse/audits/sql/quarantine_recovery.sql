WITH pieces AS (
    SELECT transaction_id, rejected_at, unnest(list_distinct(string_split(reject_reason, '; '))) AS reason FROM rejected_records
),
dated AS (SELECT *, min(rejected_at) OVER (PARTITION BY reason, transaction_id) AS first_rejected FROM pieces)
SELECT reason, count(*) AS rejects, count(*) FILTER (transaction_id IS NULL) AS without_id,
       count(DISTINCT transaction_id) AS transactions,
       count(DISTINCT transaction_id) FILTER (loaded_at > first_rejected) AS loaded_later,
       count(DISTINCT transaction_id) FILTER (loaded_at <= first_rejected) AS already_loaded,
       count(DISTINCT transaction_id) FILTER (loaded_at IS NULL) AS still_missing
FROM dated LEFT JOIN fact_sales USING (transaction_id) GROUP BY reason
