WITH ${_sales_changes},
earlier AS (
    SELECT strftime(transaction_date, '%Y-%m') AS sales_month, region, count(*) AS n,
           round(sum(net_amount::DECIMAL(28, 6)), 2) AS net
    FROM fact_sales GROUP BY ALL
),
later AS (
    SELECT strftime(transaction_date, '%Y-%m') AS sales_month, region, count(*) AS n,
           round(sum(net_amount::DECIMAL(28, 6)), 2) AS net
    FROM loaded GROUP BY ALL
)
SELECT sales_month, region, coalesce(earlier.n, 0) AS transactions_before, coalesce(later.n, 0) AS transactions_after,
       coalesce(earlier.net, 0)::DOUBLE AS sales_before, coalesce(later.net, 0)::DOUBLE AS sales_after,
       (coalesce(later.net, 0) - coalesce(earlier.net, 0))::DOUBLE AS sales_change
FROM earlier FULL JOIN later USING (sales_month, region)
WHERE sales_month <= (SELECT max(sales_month) FROM earlier)
  AND (transactions_before <> transactions_after OR sales_before <> sales_after)
