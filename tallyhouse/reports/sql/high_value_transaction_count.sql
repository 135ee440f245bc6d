SELECT count(*) AS transactions_over_1000 FROM fact_sales WHERE net_amount > 1000
