WITH named AS (SELECT * REPLACE (trim(customer_id, ' ') AS customer_id) FROM customer_errors)
SELECT customer_id, error_reason, count(DISTINCT run_id) AS runs, count(*) AS errors, min(logged_at) AS first_logged,
       max(logged_at) AS last_logged, customer_id IN (SELECT customer_id FROM customer_master) AS in_master
FROM named WHERE customer_id <> '' AND error_reason IS NOT NULL
GROUP BY customer_id, error_reason HAVING runs > 1
