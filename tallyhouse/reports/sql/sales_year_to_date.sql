WITH days AS (SELECT transaction_date::DATE AS sales_date, sum(net_amount) AS net FROM wh_fact_sales GROUP BY ALL),
calendar AS (SELECT unnest(generate_series(min(sales_date), max(sales_date), INTERVAL 1 DAY))::DATE AS sales_date FROM days)
SELECT sales_date, coalesce(net, 0)::DECIMAL(29, 4) AS daily_sales,
       (sum(daily_sales) OVER (PARTITION BY year(sales_date) ORDER BY sales_date))::DECIMAL(29, 4) AS sales_ytd
FROM calendar LEFT JOIN days USING (sales_date)
