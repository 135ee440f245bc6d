SELECT f.region AS sale_region, coalesce(c.region, '(none)') AS home_region, count(*) AS transactions,
       count(DISTINCT customer_id) AS customers, sum(net_amount)::DECIMAL(29, 4) AS total_sales,
       100 * total_sales::DOUBLE / nullif(sum(total_sales) OVER (PARTITION BY f.region), 0)::DOUBLE AS share_pct
FROM wh_fact_sales f LEFT JOIN wh_dim_customer c USING (customer_id)
GROUP BY 1, 2
