SELECT strftime(transaction_date, '%Y-%m') AS sales_month, count(*) AS transactions,
       count(*) FILTER (days > 2) AS over_2_days, count(*) FILTER (days > 7) AS over_7_days,
       count(*) FILTER (days > 30) AS over_30_days, max(days)::INTEGER AS longest_days,
       coalesce(round(sum(net_amount::DECIMAL(28, 6)) FILTER (
           date_trunc('month', greatest(loaded_at, updated_at)) > transaction_date), 2), 0)::DOUBLE AS net_after_month_end
FROM (SELECT *, loaded_at::DATE - transaction_date::DATE AS days FROM fact_sales) GROUP BY 1
