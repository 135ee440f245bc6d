WITH ${_sales_changes},
seen AS (SELECT customer_id, min(transaction_date) AS earliest FROM writes GROUP BY ALL)
SELECT customer_id, least(d.first_seen_date, earliest) AS first_seen_date,
       CASE WHEN d.first_seen_date IS NULL THEN 'inserted' WHEN earliest < d.first_seen_date THEN 'moved' ELSE 'kept' END AS action
FROM dim_customer d FULL JOIN seen USING (customer_id)
