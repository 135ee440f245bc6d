WITH ids AS (
    SELECT run_id FROM etl_run_log UNION SELECT load_run_id FROM fact_sales UNION SELECT load_run_id FROM rejected_records
),
runs AS (
    SELECT run_id, status, rows_inserted + rows_updated AS logged_written,
           (SELECT count(*) FROM fact_sales WHERE load_run_id = ids.run_id) AS facts_found, rows_rejected AS logged_rejected,
           (SELECT count(*) FROM rejected_records WHERE load_run_id = ids.run_id) AS rejects_found
    FROM ids LEFT JOIN etl_run_log USING (run_id) WHERE run_id IS NOT NULL
)
SELECT *, status IS NOT NULL AND rejects_found = coalesce(logged_rejected, 0) AND facts_found <= coalesce(logged_written, 0)
          AS consistent
FROM runs
