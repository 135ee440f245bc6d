-- The master with the rows of a preceding clause, winners, laid over it.
SELECT ${_customer_columns}, loaded_at FROM customer_master ANTI JOIN winners USING (customer_id)
UNION ALL
SELECT ${_customer_columns}, coalesce(loaded_at, TIMESTAMP '2026-01-01')
FROM winners LEFT JOIN (SELECT customer_id, loaded_at FROM customer_master) USING (customer_id)
