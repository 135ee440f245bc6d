WITH months AS (
    SELECT strftime(transaction_date, '%Y-%m') AS sales_month, count(*) AS transactions, ${_net_total} AS total_sales
    FROM fact_sales GROUP BY sales_month
)
SELECT *, round(100 * (total_sales / nullif(lag(total_sales) OVER (ORDER BY sales_month), 0) - 1), 1) AS mom_change_pct
FROM months ORDER BY sales_month
