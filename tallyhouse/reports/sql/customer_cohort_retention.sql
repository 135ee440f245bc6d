WITH cohorts AS (
    SELECT customer_id, first_seen_date, strftime(first_seen_date, '%Y-%m') AS cohort_month,
           count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM dim_customer
)
SELECT cohort_month, date_diff('month', date_trunc('month', first_seen_date), date_trunc('month', transaction_date)) AS months_since,
       cohort_size, count(DISTINCT customer_id) AS active_customers, 100 * active_customers / cohort_size AS retention_pct,
       ${_net_total} AS net_total
FROM fact_sales JOIN cohorts USING (customer_id)
WHERE months_since >= 0 GROUP BY 1, 2, 3
