SELECT 'rows' AS section, 'fact_sales' AS label, count(*)::DOUBLE AS value, NULL::TIMESTAMP AS at_time FROM fact_sales
UNION ALL SELECT 'rows', 'dim_product', count(*), NULL FROM dim_product
UNION ALL SELECT 'rows', 'dim_customer', count(*), NULL FROM dim_customer
UNION ALL SELECT 'rows', 'rejected_records', count(*), NULL FROM rejected_records
UNION ALL SELECT 'runs', status, count(*), max(started_at) FROM etl_run_log GROUP BY status
UNION ALL SELECT 'watermark', 'sales', NULL, max(transaction_date) FROM fact_sales
UNION ALL (SELECT 'rejects', reject_reason, count(*), NULL FROM rejected_records GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 10)
UNION ALL SELECT 'revenue', region, ${_net_total}, NULL FROM fact_sales GROUP BY region
