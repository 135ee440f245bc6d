SELECT region, count(*) AS transactions_over_1000 FROM fact_sales WHERE net_amount > 1000
GROUP BY region ORDER BY transactions_over_1000 DESC, region
