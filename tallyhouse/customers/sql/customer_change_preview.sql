WITH ${_customer_records},
compared AS (
    SELECT customer_id, unnest(['customer_name', 'email', 'region', 'join_date', 'loyalty_points']) AS attribute,
           unnest([m.customer_name, m.email, m.region, m.join_date::VARCHAR, m.loyalty_points::VARCHAR]) AS old_value,
           unnest([w.customer_name, w.email, w.region, w.join_date::VARCHAR, w.loyalty_points::VARCHAR]) AS new_value,
           unnest(['Unknown', NULL, 'Unknown', NULL, '0']) AS gap, file_id, source_row_num
    FROM customer_master m JOIN last_valid w USING (customer_id)
)
SELECT * EXCLUDE (gap), CASE WHEN old_value IS NOT DISTINCT FROM gap THEN 'filled'
                             WHEN new_value IS NOT DISTINCT FROM gap THEN 'erased' ELSE 'replaced' END AS effect
FROM compared WHERE old_value IS DISTINCT FROM new_value
