WITH runs AS (SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS position FROM etl_run_log)
SELECT run_id, source_file, status, started_at, position,
       (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS seconds,
       rows_extracted, rows_rejected, rows_inserted, rows_updated, rows_skipped,
       status <> 'SUCCESS' AND NOT EXISTS (
           SELECT 1 FROM runs later
           WHERE later.source_file = runs.source_file AND later.position > runs.position AND later.status = 'SUCCESS'
       ) AS needs_retry
FROM runs
