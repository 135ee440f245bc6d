SELECT coalesce(sum(net_amount), 0)::DECIMAL(29, 4) AS total_sales, count(DISTINCT transaction_id) AS transactions,
       total_sales::DOUBLE / nullif(transactions, 0) AS average_sale,
       count(*) FILTER (net_amount > 1000) AS high_value_transactions,
       coalesce(sum(net_amount) FILTER (transaction_date >= '2024-01-01' AND transaction_date < '2024-10-01'), 0)::DECIMAL(29, 4)
           AS sales_ytd,
       (SELECT count(*) FROM customer_master) AS total_customers,
       (SELECT coalesce(sum(loyalty_points), 0)::BIGINT FROM customer_master) AS total_loyalty_points
FROM wh_fact_sales
