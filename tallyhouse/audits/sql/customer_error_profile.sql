SELECT run_id, error_reason, count(*) AS errors, max(logged_at) AS last_logged,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share_pct
FROM customer_errors GROUP BY run_id, error_reason
