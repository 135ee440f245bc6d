SELECT region, sum(net_amount)::DECIMAL(29, 4) AS net_revenue,
       100 * net_revenue::DOUBLE / nullif(sum(net_revenue) OVER (), 0)::DOUBLE AS share_pct,
       row_number() OVER (ORDER BY net_revenue DESC, region) AS position
FROM wh_fact_sales GROUP BY region
