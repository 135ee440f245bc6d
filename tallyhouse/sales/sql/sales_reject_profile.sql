WITH ${_sales_records},
reasons AS (
    SELECT source_file, reject_reason, unnest(string_split(reject_reason, '; ')) AS reason FROM sales_records
)
SELECT source_file, reason, count(*) AS records, count(*) FILTER (reason = reject_reason) AS only_reason,
       100 * count(*) / (SELECT count(*) FROM sales_feed f WHERE f.source_file = reasons.source_file) AS share_pct
FROM reasons GROUP BY source_file, reason
