WITH days AS (
    SELECT region, transaction_date::DATE AS sales_date, count(*) AS transactions,
           round(sum(net_amount::DECIMAL(28, 6)), 2) AS net, 100 * count(*) FILTER (discount > 0) / count(*) AS discounted_pct
    FROM fact_sales GROUP BY 1, 2
),
judged AS (
    SELECT *, (SELECT sum(net) FROM days earlier
               WHERE earlier.region = days.region AND days.sales_date - earlier.sales_date BETWEEN 1 AND 28) AS net_before
    FROM days WHERE sales_date >= (SELECT min(sales_date) + 28 FROM days)
)
SELECT region, sales_date, transactions, net::DOUBLE AS daily_sales, net_before::DOUBLE / 28 AS baseline,
       daily_sales / baseline AS lift, discounted_pct
FROM judged WHERE net_before > 0 AND net * 28 > 2 * net_before
