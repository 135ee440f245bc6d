WITH sales AS (
    SELECT strftime(transaction_date, '%Y-%m') AS m, region AS r, coalesce(category, '(none)') AS c, customer_id, net_amount
    FROM wh_fact_sales LEFT JOIN dim_product USING (product_id)
)
SELECT grouping(m, r, c) AS level, coalesce(m, '(all)') AS sales_month, coalesce(r, '(all)') AS region,
       coalesce(c, '(all)') AS category, count(*) AS transactions, count(DISTINCT customer_id) AS customers,
       sum(net_amount)::DECIMAL(29, 4) AS total_sales, count(*) FILTER (net_amount > 1000) AS high_value_transactions
FROM sales GROUP BY CUBE (m, r, c) HAVING count(*) > 0
