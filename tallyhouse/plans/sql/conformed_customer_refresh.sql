SELECT *, 'kept' AS action FROM wh_dim_customer ANTI JOIN customer_master USING (customer_id)
UNION ALL
SELECT m.* EXCLUDE (loaded_at), TIMESTAMP '2026-01-01',
       CASE WHEN d.customer_id IS NULL THEN 'inserted'
            WHEN (m.customer_name, m.email, m.region, m.join_date, m.loyalty_points)
                 IS DISTINCT FROM (d.customer_name, d.email, d.region, d.join_date, d.loyalty_points) THEN 'changed'
            ELSE 'same' END
FROM customer_master m LEFT JOIN wh_dim_customer d ON d.customer_id = m.customer_id
