SELECT transaction_date::DATE AS sales_date, region, count(*) AS transactions, sum(quantity)::BIGINT AS units_sold,
       ${_net_total} AS total_sales, count(*) FILTER (net_amount > 1000) AS high_value_transactions
FROM fact_sales GROUP BY 1, 2
